"""Readers: landed tables, directories of files, sockets and Kafka topics."""

from rillet.sources.tables import read_table
from rillet.sources.live import read_kafka, read_landed_stream, read_lines, read_log_files

__all__ = ["read_table", "read_lines", "read_log_files", "read_kafka", "read_landed_stream"]
