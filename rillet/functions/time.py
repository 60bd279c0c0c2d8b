"""Time expressions: epoch-aligned batches and UTC rendering.

Batches are cut with integer microsecond arithmetic, so a time exactly on a
boundary belongs to the later batch and no floating point is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_start(ts, seconds: float) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds ``ts``."""
    width = int(round(seconds * 1_000_000))
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def batch_end(ts, seconds: float) -> Column:
    width = int(round(seconds * 1_000_000))
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)) + F.lit(width))


def epoch_millis(ts) -> Column:
    return F.unix_millis(_col(ts))


def utc_stamp(ts) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss'Z'`` of the instant in UTC, whatever the session zone."""
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(_col(ts)).cast("decimal(18,6)"))
    plain = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds).cast("string")
    return F.concat(F.replace(plain, F.lit(" "), F.lit("T")), F.lit("Z"))


def parse_local_time(text, zone: str = "+08:00", pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text written at a fixed UTC offset into an instant, or null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" " + zone)),
                              F.lit(pattern + " XXX"))
