"""Column expressions shared by the jobs."""

from rillet.functions.text import (
    tokens, decode_utf8, java_trim, decimal_or_null, is_decimal_literal,
)
from rillet.functions.time import batch_start, batch_end, utc_stamp, parse_local_time, epoch_millis

__all__ = [
    "tokens", "decode_utf8", "java_trim", "decimal_or_null", "is_decimal_literal",
    "batch_start", "batch_end", "utc_stamp", "parse_local_time", "epoch_millis",
]
