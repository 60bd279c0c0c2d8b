"""The options that readers hand to Spark, seen by a stand-in for the session; no broker or socket is needed."""

from types import SimpleNamespace

import pytest

from rillet.operators.messages import gap_offsets
from rillet.sources.live import read_kafka, read_kafka_range, read_lines


class Reader:
    """Notes the format and options it is given."""

    def __init__(self):
        self.seen = {}

    def format(self, name):
        self.seen["format"] = name
        return self

    def option(self, key, value):
        self.seen[key] = value
        return self

    def load(self, *path):
        return self

    def withColumnRenamed(self, old, new):
        self.seen[f"column {old}"] = new
        return self


@pytest.fixture
def session():
    return SimpleNamespace(readStream=Reader(), read=Reader())


def test_socket_lines(session):
    assert read_lines(session, host="feeder", port="9999").seen == {
        "format": "socket", "host": "feeder", "port": 9999, "includeTimestamp": True, "column value": "line",
        "column timestamp": "received_at"}
    with pytest.raises(ValueError):
        read_lines(session, host="feeder")


def test_kafka_directly_and_as_a_group(session):
    plain = {"format": "kafka", "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "words,telemetry",
             "startingOffsets": "earliest"}
    assert read_kafka(session, "b1:9092,b2:9092", ["words", "telemetry"], starting_offsets="earliest").seen == plain
    session.readStream = Reader()
    assert read_kafka(session, "b1:9092,b2:9092", "words,telemetry", starting_offsets="earliest", group="g",
                      min_partitions=64, options={"kafka.security.protocol": "SSL"}).seen == plain | {
        "kafka.group.id": "g", "minPartitions": 64, "kafka.security.protocol": "SSL"}


def test_kafka_gaps_are_read_again(spark, session):
    audit = spark.createDataFrame([("words", 0, 90, 12), ("words", 11, 99, 7), ("words", 2, 50, None), ("all", 0, 5, None)],
                                  "topic string, partition int, last_offset long, first_missing long")
    (row,) = gap_offsets(audit).collect()
    assert read_kafka_range(session, "b:9092", row.starting_offsets, row.ending_offsets).seen == {
        "format": "kafka", "kafka.bootstrap.servers": "b:9092", "assign": '{"words": [0, 11]}',
        "startingOffsets": '{"words":{"0":12,"11":7}}', "endingOffsets": '{"words":{"0":91,"11":100}}',
        "failOnDataLoss": "true"}
