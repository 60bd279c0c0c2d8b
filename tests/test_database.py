"""Database outputs that stay whole and count once, in a database embedded in the test process."""

import pytest

from rillet.sinks import jdbc
from rillet.sources.live import read_landed_stream
from rillet.sources.tables import SCHEMAS
from rillet.streaming import jobs

PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_a_failed_replacement_leaves_the_old_rows(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    rows = lambda *names: spark.createDataFrame([(n,) for n in names], "name string")
    stored = lambda: sorted((r.batch_id, r.name) for r in jdbc.read_table(spark, url, "packets", PROPS).collect())
    jdbc.write_batch(rows("a", "b"), url, "packets", 1, PROPS, "name VARCHAR(3)")
    jdbc.write_batch(rows("c"), url, "packets", 2, PROPS, "name VARCHAR(3)")
    with pytest.raises(Exception):      # the new name is too long for the table, so its insert fails after the delete
        jdbc.write_batch(rows("x", "too long"), url, "packets", 1, PROPS, "name VARCHAR(30)")
    assert stored() == [(1, "a"), (1, "b"), (2, "c")]
    jdbc.write_batch(rows("x"), url, "packets", 1, PROPS, "name VARCHAR(3)")
    assert stored() == [(1, "x"), (2, "c")]


def test_word_totals_count_every_batch_once(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    seeds = spark.createDataFrame([("a", 10), ("never", 0)], "word string, total bigint")
    jdbc.add_totals(seeds, url, "word_totals", -1, "word", "total", PROPS, "word VARCHAR(200)")
    # Made-up lines, one landed file per batch.
    for i, line in enumerate(["a b  a", "b A"]):
        spark.sql(f"SELECT {i}L line_id, 's' source, '{line}' line, TIMESTAMP'2026-03-02 00:00:00' received_at").coalesce(
            1).write.parquet(f"{tmp_path}/landing/{i}")
    stream = read_landed_stream(spark, f"{tmp_path}/landing/*", SCHEMAS["socket_lines"], max_files_per_trigger=1)
    jobs.word_totals_to_database(stream, url=url, properties=PROPS, checkpoint=f"{tmp_path}/ck",
                                 available_now=True).awaitTermination()
    stored = lambda: {r.word: r.total for r in jdbc.read_table(spark, url, "word_totals", PROPS).collect()}
    expected = {"a": 12, "b": 2, "": 1, "A": 1, "never": 0}
    assert stored() == expected
    again = spark.createDataFrame([("a", 2), ("b", 1), ("", 1)], "word string, total bigint")
    for batch in (0, 1, -1):
        jdbc.add_totals(again, url, "word_totals", batch, "word", "total", PROPS)
    assert stored() == expected
