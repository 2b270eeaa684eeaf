"""Edge requests → the ``edge_events`` table.

Shaping is a narrow projection (no shuffle): defaults for missing location fields, a bounded route
group for tagging, text cut to the lengths a JavaScript worker keeps, and a safe byte count.
The table is append-only with a 30-day lifetime; see :func:`retention_cutoff`.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalfold.functions.edge import js_byte_count, normalize_route, utf16_prefix
from signalfold.functions.time import from_epoch_ns

# Lengths the worker keeps, in UTF-16 code units, and the table lifetime.
MAX_PATH_UNITS = 256
MAX_AGENT_UNITS = 128
EDGE_TTL = timedelta(days=30)

EDGE_EVENT_COLUMNS = [
    "ts", "ts_ns", "colo", "country", "http_method", "path_group", "http_status",
    "latency_ms", "bytes_out", "cf_ray", "ua", "full_path",
]
# Clustering keys of the stored table: low-cardinality tags first, then time.
EDGE_CLUSTER_KEYS = ["colo", "country", "http_method", "ts"]


def shape_edge_events(requests: DataFrame) -> DataFrame:
    """One edge event per raw request (duplicates kept)."""
    return requests.select(
        from_epoch_ns("ts_ns").alias("ts"),
        F.col("ts_ns").cast("long").alias("ts_ns"),
        F.coalesce(F.col("colo"), F.lit("DEV")).alias("colo"),
        F.coalesce(F.col("country"), F.lit("XX")).alias("country"),
        F.col("http_method"),
        normalize_route(F.col("url_path")).alias("path_group"),
        F.col("http_status").cast("long").alias("http_status"),
        F.col("latency_ms").cast("double").alias("latency_ms"),
        js_byte_count(F.col("content_length")).alias("bytes_out"),
        F.coalesce(F.col("ray_id"), F.lit("")).alias("cf_ray"),
        F.coalesce(utf16_prefix(F.col("user_agent"), MAX_AGENT_UNITS), F.lit("")).alias("ua"),
        F.concat(
            F.coalesce(utf16_prefix(F.col("url_path"), MAX_PATH_UNITS), F.lit("")),
            F.coalesce(F.col("url_query"), F.lit("")),
        ).alias("full_path"),
    )


def retention_cutoff(now: datetime, ttl: timedelta = EDGE_TTL) -> datetime:
    """The oldest time still inside the lifetime at ``now``."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return now - ttl
