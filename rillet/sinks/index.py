"""Search-index outputs.

``write_index`` stores documents under their id in an index folder, one
sub-folder per micro-batch, overwritten when the batch is written again;
reading the index keeps the newest document per id, which is how a search
index treats a re-sent document with the same id.  ``write_bulk`` writes the
same documents as newline-delimited bulk requests (an action line, then the
document line) for loading into a search engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_index(docs: DataFrame, path: str, batch_id: int, id_col: str = "doc_id",
                doc_col: str = "document") -> None:
    """Write ``(id, document)`` rows of one batch; a rerun replaces the batch."""
    (docs.select(F.col(id_col).alias("_id"), F.col(doc_col).alias("document"))
     .write.mode("overwrite").json(_batch_path(path, batch_id)))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Current documents of an index folder: the newest batch's copy of each id."""
    stored = spark.read.schema("_id string, document string, batch_id bigint").json(path)
    newest = Window.partitionBy("_id").orderBy(F.col("batch_id").desc())
    return (stored.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
            .select("_id", "document"))


def bulk_action(index: str, id_col: str = "doc_id") -> Column:
    return F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                       F.col(id_col).alias("_id")).alias("index")))


def write_bulk(docs: DataFrame, path: str, batch_id: int, index: str,
               id_col: str = "doc_id", doc_col: str = "document") -> None:
    """Bulk-request lines of one batch: each action line precedes its document."""
    lines = docs.select(F.explode(F.array(bulk_action(index, id_col), F.col(doc_col)))
                        .alias("value"))
    lines.write.mode("overwrite").text(_batch_path(path, batch_id))
