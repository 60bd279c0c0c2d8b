"""Word and line jobs over received text (``socket_lines``, ``kafka_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import decode_utf8
from rillet.operators import batches, state, windows, words
from rillet.sources.tables import read_table

FEEDER_CONNECTIONS = ("feeder-north:9999", "feeder-north:9999#2")

# Tokens of socket_lines: split on single spaces, trailing empty tokens
# dropped, a line of spaces giving none and an empty line one empty token.
SOCKET_TOKENS_CTE = """
WITH tok AS (
  SELECT line_id, source, received_at,
         unnest(t) AS word,
         unnest(generate_series(0, len(t) - 1))::INTEGER AS position
  FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS t
        FROM socket_lines)
)
"""


def socket_tokens(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "socket_lines")
    return words.tokenize(lines, keep=["line_id", "source", "received_at"], token="word")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every received line with their position in the line."""
    lines = read_table(spark, folder, "socket_lines")
    return words.tokenize(lines, keep=["line_id"]).select("line_id", "position", "token")


TOKENIZE_LINES_SQL = SOCKET_TOKENS_CTE + "SELECT line_id, position, word AS token FROM tok"


def word_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence with the count one."""
    lines = read_table(spark, folder, "socket_lines")
    return words.word_rows(lines, keep=["line_id"]).select("line_id", "position", "word", "one")


WORD_ROWS_SQL = SOCKET_TOKENS_CTE + "SELECT line_id, position, word, 1::INTEGER AS one FROM tok"


def word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every exact word over all received text."""
    return words.word_count(socket_tokens(spark, folder))


WORD_COUNT_TOTALS_SQL = SOCKET_TOKENS_CTE + "SELECT word, count(*) AS count FROM tok GROUP BY word"


def line_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source connection and exact whole line."""
    lines = read_table(spark, folder, "socket_lines")
    return words.count_by_value(lines, "line", by=["source"])


LINE_VALUE_COUNTS_SQL = """
SELECT source, line, count(*) AS count FROM socket_lines GROUP BY source, line
"""


def sql_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per 1-second batch, rows per word of the batch's ``words(word)`` table, in SQL."""
    tok = batches.with_batches(socket_tokens(spark, folder), "received_at", 1.0)
    return spark.sql("SELECT batch_start, word, count(*) AS total FROM {words} "
                     "GROUP BY batch_start, word", words=tok.select("batch_start", "word"))


SQL_WORD_COUNT_SQL = SOCKET_TOKENS_CTE + """
SELECT to_timestamp(epoch_us(received_at) // 1000000) AS batch_start, word, count(*) AS total
FROM tok GROUP BY ALL
"""


def batch_show(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 word counts of each 1-second batch under its batch-time header."""
    counts = sql_word_count(spark, folder)
    return batches.batch_show(counts, seconds=1.0, n=20, order=("word",))


def text_files_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The ``word<TAB>count`` lines written for each 1-second batch."""
    tok = batches.with_batches(socket_tokens(spark, folder), "received_at", 1.0)
    counts = words.word_count(tok, by=["batch_start"])
    return counts.select("batch_start", F.concat_ws("\t", "word", F.col("count").cast("string"))
                         .alias("text"))


TEXT_FILES_PER_BATCH_SQL = SOCKET_TOKENS_CTE + """
SELECT batch_start, word || chr(9) || cast(n AS VARCHAR) AS text FROM (
  SELECT to_timestamp(epoch_us(received_at) // 1000000) AS batch_start, word, count(*) AS n
  FROM tok GROUP BY ALL)
"""


def socket_words_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """The rows stored per word occurrence: ``name`` is the word, ``value`` is '1'."""
    lines = read_table(spark, folder, "socket_lines")
    return (words.tokenize(lines, keep=["line_id"], token="name")
            .select("line_id", "position", "name", F.lit("1").alias("value")))


SOCKET_WORDS_TO_DATABASE_SQL = SOCKET_TOKENS_CTE + """
SELECT line_id, position, word AS name, '1' AS value FROM tok
"""


def feeder_union(spark: SparkSession, folder: str) -> DataFrame:
    """The two connections to the north feeder as one stream; duplicates stay.

    Both connections are landed in one table and each row belongs to one
    connection, so their bag union is a single scan filtered on the two
    sources (pushed to Parquet); live connections are merged with
    :func:`rillet.operators.sets.union_streams`.
    """
    lines = read_table(spark, folder, "socket_lines").select("line_id", "source", "line",
                                                               "received_at")
    return lines.where(F.col("source").isin(*FEEDER_CONNECTIONS))


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of both north-feeder connections merged, duplicates kept."""
    return feeder_union(spark, folder)


UNION_STREAMS_SQL = """
SELECT line_id, source, line, received_at FROM socket_lines WHERE source = 'feeder-north:9999'
UNION ALL
SELECT line_id, source, line, received_at FROM socket_lines WHERE source = 'feeder-north:9999#2'
"""


def socket_line_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Identical whole lines per 1-second batch over both north-feeder connections."""
    merged = batches.with_batches(feeder_union(spark, folder), "received_at", 1.0)
    return words.count_by_value(merged, "line", by=["batch_start"])


SOCKET_LINE_VALUE_COUNTS_SQL = """
SELECT to_timestamp(epoch_us(received_at) // 1000000) AS batch_start, line, count(*) AS count
FROM socket_lines WHERE source IN ('feeder-north:9999', 'feeder-north:9999#2') GROUP BY ALL
"""


def arrival_batches(spark: SparkSession, folder: str, interval: float = 1.0) -> DataFrame:
    """The batch of every received line by arrival time."""
    lines = read_table(spark, folder, "socket_lines")
    return (batches.with_batches(lines, "received_at", interval, end="batch_end")
            .select("line_id", "batch_start", "batch_end"))


ARRIVAL_BATCHES_SQL = """
SELECT line_id, to_timestamp(epoch_us(received_at) // 1000000) AS batch_start,
       to_timestamp(epoch_us(received_at) // 1000000 + 1) AS batch_end
FROM socket_lines
"""


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten lines of each 1-second batch."""
    lines = read_table(spark, folder, "socket_lines").select("line_id", "line", "received_at")
    shown = batches.batch_preview(lines, "received_at", 1.0, n=10,
                                  order=[F.col("received_at"), F.col("line_id")])
    return shown.select("batch_start", "line_id", "line")


def sliding_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each 30-second window sliding by 5 seconds, joined with commas."""
    lines = read_table(spark, folder, "socket_lines")
    return windows.sliding_concat(lines, "received_at", "line", order=["line_id"])


SLIDING_CONCAT_SQL = """
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 30) AS window_end, count(*) AS n,
       string_agg(line, ',' ORDER BY received_at, line_id) AS lines
FROM (SELECT *, (epoch_us(received_at) // 5000000) * 5 - 5 * k AS w
      FROM socket_lines, range(6) r(k))
GROUP BY w
"""


def sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word in every 30-second window sliding by 5 seconds."""
    return windows.sliding_count(socket_tokens(spark, folder), "received_at")


SLIDING_WORD_COUNT_SQL = SOCKET_TOKENS_CTE + """
SELECT to_timestamp(w) AS window_start, word, count(*) AS count
FROM (SELECT *, (epoch_us(received_at) // 5000000) * 5 - 5 * k AS w FROM tok, range(6) r(k))
GROUP BY ALL
"""


def stateful_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded running count per word, emitted at every occurrence."""
    seeds = read_table(spark, folder, "word_seeds")
    tok = socket_tokens(spark, folder)
    counted = state.running_count(tok, "word", ["received_at", "line_id", "position"],
                                  seed=seeds)
    return counted.select("line_id", "position", "word", "count")


STATEFUL_WORD_COUNT_SQL = SOCKET_TOKENS_CTE + """
SELECT line_id, position, tok.word,
       coalesce(s.seed, 0) + row_number() OVER (PARTITION BY tok.word
                                                ORDER BY received_at, line_id, position) AS count
FROM tok LEFT JOIN word_seeds s ON s.word = tok.word
"""


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words of all received text."""
    return words.top_words(words.word_count(socket_tokens(spark, folder)), n=n)


TOP_WORDS_SQL = SOCKET_TOKENS_CTE + """
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM (SELECT word, count(*) AS count FROM tok GROUP BY word)
ORDER BY count DESC, word LIMIT 100
"""


def heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that make up at least one percent of all received tokens."""
    return words.heavy_hitters(socket_tokens(spark, folder), fraction=0.01)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and estimated distinct words per UTC day of received text."""
    tok = socket_tokens(spark, folder).withColumn(
        "day", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())))
    return words.approx_distinct_words(tok, by=["day"])


def kafka_text_records(spark: SparkSession, folder: str, topic: str = "words") -> DataFrame:
    """Distinct records of a text topic with the value decoded as UTF-8."""
    msgs = read_table(spark, folder, "kafka_messages").where(F.col("topic") == topic)
    msgs = msgs.dropDuplicates(["topic", "partition", "offset"])
    return msgs.select("partition", "offset", "timestamp", decode_utf8("value").alias("value"))


def kafka_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 2-second batch of the ``words`` topic, keys dropped."""
    tok = words.tokenize(kafka_text_records(spark, folder), "value", keep=["timestamp"],
                         token="word")
    return words.word_count(batches.with_batches(tok, "timestamp", 2.0), by=["batch_start"])


KAFKA_WORDS_CTE = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp",
         decode(value) AS value
  FROM kafka_messages WHERE topic = 'words'
), tok AS (
  SELECT "partition", "offset", "timestamp", unnest(t) AS word,
         unnest(generate_series(0, len(t) - 1))::INTEGER AS position
  FROM (SELECT *, CASE WHEN value IS NULL THEN []::VARCHAR[]
                       WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM rec)
)
"""

KAFKA_WORD_COUNT_SQL = KAFKA_WORDS_CTE + """
SELECT to_timestamp((epoch_us("timestamp") // 2000000) * 2) AS batch_start, word, count(*) AS count
FROM tok GROUP BY ALL
"""


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each word occurrence of the ``words`` topic numbered by its running count."""
    tok = words.tokenize(kafka_text_records(spark, folder), "value",
                         keep=["partition", "offset", "timestamp"], token="word")
    counted = state.running_count(tok, "word", ["timestamp", "partition", "offset", "position"])
    return counted.select("partition", "offset", "position", "word", "count")


RUNNING_COUNT_SQL = KAFKA_WORDS_CTE + """
SELECT "partition", "offset", position, word,
       row_number() OVER (PARTITION BY word ORDER BY "timestamp", "partition", "offset", position)
         AS count
FROM tok
"""


def word_totals_database(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the database table of word totals, which starts with the seeds, after all received text.

    :func:`rillet.streaming.jobs.word_totals_to_database` keeps such a table up to date.
    """
    seeds = read_table(spark, folder, "word_seeds").select("word", F.col("seed").alias("total"))
    counted = words.word_count(words.tokenize(read_table(spark, folder, "socket_lines"), token="word").select("word"))
    return seeds.unionByName(counted.withColumnRenamed("count", "total")).groupBy("word").agg(F.sum("total").alias("total"))


WORD_TOTALS_DATABASE_SQL = f"""
SELECT word, sum(total)::BIGINT AS total
FROM (SELECT word, seed AS total FROM word_seeds UNION ALL SELECT word, "count" FROM ({WORD_COUNT_TOTALS_SQL}))
GROUP BY word
"""
