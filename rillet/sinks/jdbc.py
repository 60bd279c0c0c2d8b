"""JDBC table outputs that are safe to replay, and whole for every reader.

Spark writes a batch in parallel to a table of its own first.  One transaction
then moves it to the target table, so readers see all of a batch or nothing, and
a failure leaves the target as it was.

* :func:`write_batch` keeps the rows of each batch under its id, and replaces them
  when the batch is written again.
* :func:`add_totals` adds a batch's numbers to one row per key, and remembers the
  batch, so that writing it again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


class _Transaction:
    """Statements that take effect together."""

    def __init__(self, connection):
        self.connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString().strip()

    def run(self, sql: str) -> int:
        statement = self.connection.createStatement()
        try:
            return statement.executeUpdate(sql)
        finally:
            statement.close()

    def names(self, columns: Sequence[str], of: str = "") -> str:
        return ", ".join(f"{of}{self._quote}{c}{self._quote}" for c in columns)

    def has_table(self, table: str) -> bool:
        name = table.split(".")[-1].strip('"`').lower()
        tables = self.connection.getMetaData().getTables(None, None, "%", None)
        found = False
        while tables.next():
            found |= tables.getString("TABLE_NAME").lower() == name
        tables.close()
        return found


@contextmanager
def _transaction(spark: SparkSession, url: str, properties: dict[str, str]) -> Iterator[_Transaction]:
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for key, value in properties.items():
        settings.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        yield _Transaction(connection)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


@contextmanager
def _landed(rows: DataFrame, url: str, table: str, properties: dict[str, str],
            column_types: str | None) -> Iterator[str]:
    """Write ``rows`` to a new table beside ``table``, which is created if there is none, and drop it in the end."""
    spark = rows.sparkSession
    landed = f"{table}_{uuid.uuid4().hex[:12]}"
    options = {"createTableColumnTypes": column_types} if column_types else {}
    with _transaction(spark, url, properties) as database:
        missing = not database.has_table(table)
    try:
        rows.write.options(**options).jdbc(url, landed, properties=properties)
        if missing:
            rows.limit(0).write.options(**options).jdbc(url, table, properties=properties)
        yield landed
    finally:
        with _transaction(spark, url, properties) as database:
            if database.has_table(landed):
                database.run(f"DROP TABLE {landed}")


def write_batch(rows: DataFrame, url: str, table: str, batch_id: int,
                properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Replace the stored rows of one batch by ``rows``, in one transaction."""
    props = dict(properties or {})
    rows = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    with _landed(rows, url, table, props, column_types) as landed, _transaction(rows.sparkSession, url, props) as database:
        columns = database.names(rows.columns)
        database.run(f"DELETE FROM {table} WHERE {database.names(['batch_id'])} = {int(batch_id)}")
        database.run(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {landed}")


def add_totals(rows: DataFrame, url: str, table: str, batch_id: int, key: str, total: str,
               properties: dict[str, str] | None = None, column_types: str | None = None) -> None:
    """Add each ``total`` of ``rows`` to the row of its ``key`` in the table, or insert the row.

    ``rows`` has one row per key.  The table ``<table>_batches`` lists the batches that
    were added; a batch in it is skipped.  The key column should have an index.
    """
    props = dict(properties or {})
    done = f"{table}_batches"
    with _landed(rows.select(key, total), url, table, props, column_types) as landed, _transaction(
            rows.sparkSession, url, props) as database:
        k, t, batch = (database.names([c]) for c in (key, total, "batch_id"))
        if not database.has_table(done):
            database.run(f"CREATE TABLE {done} ({batch} BIGINT NOT NULL PRIMARY KEY)")
        new = database.run(f"INSERT INTO {done} SELECT DISTINCT {int(batch_id)} FROM {landed} "
                           f"WHERE NOT EXISTS (SELECT 1 FROM {done} WHERE {batch} = {int(batch_id)})")
        if new:
            same = f"{landed}.{k} = {table}.{k}"
            database.run(f"UPDATE {table} SET {t} = {t} + (SELECT {landed}.{t} FROM {landed} WHERE {same}) "
                         f"WHERE EXISTS (SELECT 1 FROM {landed} WHERE {same})")
            database.run(f"INSERT INTO {table} ({k}, {t}) SELECT {k}, {t} FROM {landed} "
                         f"WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {same})")
