"""Time expressions: epoch conversions and fixed-width buckets.

All buckets are aligned to an origin (the Unix epoch unless given) and labelled by their start,
so a bucket is the same on every executor and in every batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a, b) -> Column:
    """Integral division of longs (SQL ``div``); ``/`` would go through a double and lose digits."""
    return F.call_function("div", _col(a).cast("long"), b if isinstance(b, Column) else F.lit(b))


def from_epoch_ns(ns) -> Column:
    """Epoch nanoseconds (bigint) as a timestamp; Spark keeps microseconds."""
    return F.timestamp_micros(idiv(ns, 1000))


def from_epoch_seconds(s) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(s).cast("long"))


def to_micros(ts) -> Column:
    """A timestamp as epoch microseconds."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def bucket(ts, width_seconds: float, origin_seconds: float = 0.0) -> Column:
    """Start of the ``width_seconds`` bucket holding ``ts``: ``date_bin`` with an explicit origin."""
    width = int(round(width_seconds * MICROS_PER_SECOND))
    origin = int(round(origin_seconds * MICROS_PER_SECOND))
    u = to_micros(ts)
    return F.timestamp_micros(u - F.pmod(u - F.lit(origin), F.lit(width)))


def minute(ts) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return bucket(ts, 60)


def truncate_millis(ts) -> Column:
    """Cut a timestamp to whole milliseconds (towards the past)."""
    return F.timestamp_millis(F.unix_millis(_col(ts).cast("timestamp")))


def seconds_between(later, earlier) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (to_micros(later) - to_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
