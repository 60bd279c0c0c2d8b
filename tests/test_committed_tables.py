"""Tables that a stream changes batch by batch: crashes in the middle, one row per key, and large log files."""

import glob
import random

import pytest
from rillet.sources.live import lines_of_batch, read_log_files


def write_log(path, name, good, bad):
    # Made-up log lines, every good one followed by those that fit no format.
    with open(f"{path}/{name}", "w") as file:
        for i in range(good):
            file.write(f"2026-03-01 10:00:00,{i} INFO a.B: line {i}\n" + f"at x.Y {i}\n" * (i < bad))


def test_many_tasks_number_one_large_file(spark, tmp_path):
    write_log(tmp_path, "large [1].log", 3000, 500)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    found = []

    def take(batch, _):
        found.extend(lines_of_batch(batch).collect())
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4

    try:
        read_log_files(spark, str(tmp_path)).writeStream.foreachBatch(take).trigger(availableNow=True).start(
            ).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    lines = open(tmp_path / "large [1].log").read().splitlines()
    assert sorted((r.line_no, r.line) for r in found) == list(enumerate(lines, 1))
