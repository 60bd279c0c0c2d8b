"""The nearest of many reference points, exactly, without comparing each point with all of them.

Some reference points, four times the square root of their number, are drawn as
pivots, and every reference point belongs to the cell of its nearest pivot.  A point
need not look into a cell if the cell's rim, or the plane halfway to its own nearest
pivot, is farther away than that pivot, which is a reference point itself.  What
remains are a few cells per point.  The points and references that meet in a cell are
compared there, and only the nearest reference of each point leaves it.  Pivots lie as densely as the reference points do, so crowded regions are
cut into many cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import checkpoint_root, ship_library

MAX_PIVOTS = 1 << 14
_BLOCK = 1 << 22        # distances computed at once


def _blocks(features: pd.Series, pivots: np.ndarray) -> Iterator[np.ndarray]:
    """Distances from each row of points to all pivots, a block of rows at a time."""
    points = np.stack(features.to_list())
    step = max(1, _BLOCK // pivots.size)
    for at in range(0, len(points), step):
        yield _distances(points[at:at + step], pivots)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2))


def _cells_to_search(distances: np.ndarray, pivots: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
    """For each point the cells that may hold a reference as near as its nearest pivot, with room for rounding."""
    own = distances.argmin(axis=1)
    near = distances.min(axis=1, keepdims=True)
    apart = _distances(pivots[own], pivots)
    plane = np.divide(distances ** 2 - near ** 2, 2 * apart, out=np.zeros_like(apart), where=apart > 0)
    limit = near + 1e-9 * distances
    return [np.flatnonzero(cells) for cells in (distances - reach <= limit) & (plane <= limit)]


def _cells(points: DataFrame, references: DataFrame, features: str) -> tuple[DataFrame, DataFrame] | None:
    """The cells that each different point must search, and the different references with their cell.

    References are numbered in the order of their other columns, ``nearest``.  None if there are no references.
    """
    spark = points.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    others = [c for c in references.columns if c != features]
    known = references.groupBy(F.col(features).alias("_ref")).agg(F.min(F.struct(*others)).alias("nearest"))
    known = known.orderBy("nearest").withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    drawn = known.orderBy(F.xxhash64("_ref"), "_ref").limit(min(MAX_PIVOTS, math.isqrt(16 * known.count())))
    pivots = np.array([row["_ref"] for row in drawn.select("_ref").collect()], float)
    if not len(pivots):
        return None

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cells = [(d.argmin(axis=1), d.min(axis=1)) for d in _blocks(batch["_ref"], pivots)]
                yield pd.DataFrame({"_ref": batch["_ref"], "cell": np.concatenate([c for c, _ in cells]),
                                    "reach": np.concatenate([r for _, r in cells])})

    placed = known.select("_ref").mapInPandas(place, "_ref array<double>, cell int, reach double").join(
        known, "_ref").checkpoint()
    reach = np.full(len(pivots), -np.inf)
    for row in placed.groupBy("cell").agg(F.max("reach").alias("reach")).collect():
        reach[row.cell] = row.reach

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cells = [found for d in _blocks(batch["_point"], pivots) for found in _cells_to_search(d, pivots, reach)]
                yield pd.DataFrame({"_point": batch["_point"], "cells": cells})

    wanted = points.select(F.col(features).alias("_point")).distinct().mapInPandas(
        search, "_point array<double>, cells array<int>").select("_point", F.explode("cells").alias("cell"))
    # Few bytes make many pairs, so the number of tasks follows the cores, not the size.
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return wanted.repartition(tasks, "cell"), placed.repartition(tasks, "cell")


def candidate_pairs(points: DataFrame, references: DataFrame, features: str = "features") -> DataFrame | None:
    """The different points and references that must be compared: ``_point``, ``_ref`` and ``nearest``.

    ``nearest`` has the reference's other columns.  None if there are no references.
    """
    cells = _cells(points, references, features)
    return cells and cells[0].join(cells[1], "cell").select("_point", "_ref", "nearest")


def _nearest_in_cell(points: pd.DataFrame, references: pd.DataFrame) -> pd.DataFrame:
    """The squared distance and number of each point's nearest reference; the lowest number of equally near ones."""
    if points.empty or references.empty:
        return pd.DataFrame({"_point": pd.Series(dtype=object), "square": pd.Series(dtype=float),
                             "_id": pd.Series(dtype=np.int64)})
    references = references.sort_values("_id")
    known, ids = np.stack(references["_ref"].to_list()), references["_id"].to_numpy()
    wanted = np.stack(points["_point"].to_list())
    squares, found = np.empty(len(wanted)), np.empty(len(wanted), np.int64)
    step = max(1, _BLOCK // len(known))
    for at in range(0, len(wanted), step):
        part = wanted[at:at + step]
        square = np.zeros((len(part), len(known)))
        for i in range(known.shape[1]):
            square += (part[:, i, None] - known[:, i]) ** 2
        best = square.argmin(axis=1)
        squares[at:at + step], found[at:at + step] = square[np.arange(len(part)), best], ids[best]
    return pd.DataFrame({"_point": points["_point"], "square": squares, "_id": found})


def nearest_reference(points: DataFrame, references: DataFrame, features: str = "features") -> DataFrame:
    """``points`` with ``distance``, Euclidean, to the nearest reference, and the other columns of it as ``nearest``.

    Both tables have an array of numbers, finite and as many in every row.  Of
    equally near references, the one with the lowest other columns is taken.  Both new
    columns are null if there are no references.
    """
    cells = _cells(points, references, features)
    if cells is None:
        others = references.select(F.struct(*[c for c in references.columns if c != features]).alias("nearest"))
        return points.withColumns({"distance": F.lit(None).cast("double"),
                                   "nearest": F.lit(None).cast(others.schema["nearest"].dataType)})
    wanted, placed = cells
    near = wanted.groupBy("cell").cogroup(placed.select("cell", "_ref", "_id").groupBy("cell")).applyInPandas(
        _nearest_in_cell, "_point array<double>, square double, _id bigint")
    best = near.groupBy("_point").agg(F.min(F.struct("square", "_id")).alias("best"))
    found = best.withColumn("_id", F.col("best._id")).join(placed.select("_id", "nearest"), "_id").select(
        "_point", F.struct("best.square", "nearest").alias("best"))
    return points.join(found, F.col(features) == F.col("_point"), "left").select(
        *[points[c] for c in points.columns], F.sqrt("best.square").alias("distance"), F.col("best.nearest").alias("nearest"))
