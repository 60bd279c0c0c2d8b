"""Point-line parsing jobs over ``point_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import points
from rillet.operators.neighbours import nearest_reference
from rillet.operators.routing import good_rows, rejected_rows
from rillet.sources.tables import read_table

TRAIN_FILES = "/landing/points/train/"
TRAINER_SOCKETS = "tcp://trainer-"
SCORER_SOCKETS = "tcp://scorer-"


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Point lines once each: copies share (source, seq)."""
    return read_table(spark, folder, "point_lines").dropDuplicates(["source", "seq"])


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled points: label and every feature of field 1."""
    out = points.parse_points(distinct_lines(spark, folder))
    return good_rows(out, ["source", "seq", "label", "features"])


def parse_points_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    """Feature arrays; the field before the comma is ignored."""
    out = points.parse_points(distinct_lines(spark, folder), labeled=False)
    return good_rows(out, ["source", "seq", "features"])


def parse_points_zero_last(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled points read the legacy way: the last feature is always 0.0."""
    out = points.parse_points(distinct_lines(spark, folder), zero_last=True)
    return good_rows(out, ["source", "seq", "label", "features"])


def point_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are not labelled points, with the reason."""
    out = points.parse_points(distinct_lines(spark, folder))
    return rejected_rows(out, ["source", "seq", "line"])


# Labelled points: label = field 0, features = field 1 split on single spaces.
POINTS_CTE = r"""
WITH d AS (SELECT DISTINCT ON (source, seq) * FROM point_lines),
f AS (
  SELECT *, string_split(line, ',') AS fl, strpos(line, ',') > 0 AS has_comma FROM d
), t AS (
  SELECT *, CASE WHEN fl[2] <> '' AND rtrim(fl[2], ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(fl[2], ' '), ' ') END AS toks
  FROM f
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(fl[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN fl[1]::DOUBLE END AS label,
    list_transform(toks, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                   THEN x::DOUBLE END) AS feats
  FROM t
)
"""

PARSE_POINTS_SQL = POINTS_CTE + """
SELECT source, seq, label, feats AS features FROM p
WHERE has_comma AND label IS NOT NULL AND NOT list_contains(list_transform(feats, lambda x: x IS NULL), true)
"""

PARSE_POINTS_UNLABELED_SQL = POINTS_CTE + """
SELECT source, seq, feats AS features FROM p
WHERE has_comma AND NOT list_contains(list_transform(feats, lambda x: x IS NULL), true)
"""

PARSE_POINTS_ZERO_LAST_SQL = POINTS_CTE + """
SELECT source, seq, label,
       CASE WHEN len(feats) = 0 THEN feats ELSE list_concat(feats[1:len(feats) - 1], [0.0]) END
         AS features
FROM p
WHERE has_comma AND label IS NOT NULL
  AND NOT list_contains(list_transform(feats[1:len(feats) - 1], lambda x: x IS NULL), true)
"""


def scoring_point_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """How far each scoring point lies from all points the k-means model was trained on."""
    trained = parse_points_unlabeled(spark, folder).where(F.col("source").startswith(TRAIN_FILES) & (F.size("features") == 3))
    scored = parse_points(spark, folder).where(F.col("source").startswith(SCORER_SOCKETS) & (F.size("features") == 3))
    found = nearest_reference(scored.select("source", "seq", "features"), trained)
    return found.select("source", "seq", "distance", F.col("nearest.source").alias("nearest_source"),
                        F.col("nearest.seq").alias("nearest_seq"))
