"""Edge traffic reports over shaped edge events.

Each function takes ``(spark, data_dir, **params)`` and returns a DataFrame; nothing is collected
except the scalar defaults some reports need (such as "now" = the newest event).
"""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField

from signalfold.functions.text import round_half_away
from signalfold.functions.time import minute
from signalfold.operators.percentiles import approx_percentiles, exact_percentiles
from signalfold.session import run_folder
from signalfold.sources import edge as edge_source
from signalfold.sources.io import expire_stored, table_exists, write_append
from signalfold.sources.tables import read_table, within
from signalfold.streaming.sinks import overwrite_partitions, read_partitions, run_available, stream_table

# Parameters of the per-location stats endpoint: location code pattern, window limits in minutes.
COLO_PATTERN = re.compile(r"[A-Z]{3,4}")
DEFAULT_WINDOW_MINUTES = 5.0
MIN_WINDOW_MINUTES = 1.0
MAX_WINDOW_MINUTES = 60.0
DEFAULT_RETENTION_NOW = datetime(2026, 4, 5, tzinfo=timezone.utc)


def edge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw edge requests shaped into edge events."""
    return edge_source.shape_edge_events(read_table(spark, data_dir, "edge_requests"))


def _in_range(df: DataFrame, start=None, end=None, col: str = "ts") -> DataFrame:
    """Events in ``[start, end]``; the same bounds on the raw nanosecond column reach the Parquet scan."""
    df = within(df, col, start, end)
    if col == "ts":
        if start is not None:
            df = df.where(F.col("ts_ns") >= F.lit(_epoch_ns(start) - 999))
        if end is not None:
            df = df.where(F.col("ts_ns") <= F.lit(_epoch_ns(end) + 999))
    return df


def _epoch_ns(t: datetime) -> int:
    t = t if t.tzinfo else t.replace(tzinfo=timezone.utc)
    return int(round(t.timestamp() * 1_000_000)) * 1000


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def shape_edge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw edge requests shaped into edge events, one per request."""
    return edge_events(spark, data_dir)


def edge_overview(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Requests, p95 latency (1 dp), error percentage (2 dp) and active locations."""
    ev = _in_range(edge_events(spark, data_dir), start, end).select("latency_ms", "http_status", "colo")
    totals = ev.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") >= 400).alias("_errors"),
        F.count_distinct("colo").alias("colos"),
    )
    p95 = exact_percentiles(ev, [], "latency_ms", {"p95": 0.95})
    out = _one_row_join(totals, p95)
    return out.select(
        "requests",
        round_half_away(F.col("p95"), 1).alias("p95_ms"),
        round_half_away(100.0 * F.col("_errors") / F.greatest(F.col("requests"), F.lit(1)), 2).alias("error_rate"),
        "colos",
    )


def edge_requests_per_minute_by_colo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge requests per UTC minute and location."""
    ev = edge_events(spark, data_dir)
    return ev.groupBy(minute("ts").alias("minute"), "colo").agg(F.count(F.lit(1)).alias("requests"))


def edge_requests_per_minute_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge requests per UTC minute and client country."""
    ev = edge_events(spark, data_dir)
    return ev.groupBy(minute("ts").alias("minute"), "country").agg(F.count(F.lit(1)).alias("requests"))


def edge_error_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC minute: requests, errors (status >= 400) and error percentage (2 dp)."""
    ev = edge_events(spark, data_dir)
    agg = ev.groupBy(minute("ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("http_status") >= 400).alias("errors")
    )
    return agg.withColumn("error_rate_pct", round_half_away(100.0 * F.col("errors") / F.col("total"), 2))


def route_latency(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per route group: requests and p50/p95/p99 (1 dp); the ``k`` groups with the largest p95."""
    # latency_ms is never null, so the count of values is the request count: one pass, no join
    ev = edge_events(spark, data_dir).select("path_group", "latency_ms")
    p = exact_percentiles(ev, ["path_group"], "latency_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, count_col="requests")
    out = p.select(
        "path_group",
        "requests",
        round_half_away("p50", 1).alias("p50_ms"),
        round_half_away("p95", 1).alias("p95_ms"),
        round_half_away("p99", 1).alias("p99_ms"),
    )
    return out.orderBy(F.col("p95_ms").desc_nulls_last(), F.col("path_group").asc()).limit(k)


def route_latency_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Route latency for every group with approximate percentiles (rank error ≤ 1/accuracy)."""
    ev = edge_events(spark, data_dir).select("path_group", "latency_ms")
    return approx_percentiles(ev, ["path_group"], "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
                              accuracy, count_col="requests")


def route_p95_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p95 latency (1 dp) per UTC minute and route group."""
    ev = edge_events(spark, data_dir).select(minute("ts").alias("minute"), "path_group", "latency_ms")
    p = exact_percentiles(ev, ["minute", "path_group"], "latency_ms", {"p95": 0.95})
    return p.select("minute", "path_group", round_half_away("p95", 1).alias("p95_ms"))


def slowest_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` route groups with the largest p95: requests, mean, p95 and max latency (1 dp)."""
    ev = edge_events(spark, data_dir).select("path_group", "latency_ms")
    out = exact_percentiles(ev, ["path_group"], "latency_ms", {"p95": 0.95}, count_col="requests", mean_col="avg",
                            max_col="max").select(
        "path_group",
        "requests",
        round_half_away("avg", 1).alias("avg_ms"),
        round_half_away("p95", 1).alias("p95_ms"),
        round_half_away("max", 1).alias("max_ms"),
    )
    return out.orderBy(F.col("p95_ms").desc_nulls_last(), F.col("path_group").asc()).limit(k)


def recent_edge_errors(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` newest failed edge requests with location, route and ray id."""
    ev = edge_events(spark, data_dir).where(F.col("http_status") >= 400)
    return ev.orderBy(
        F.col("ts_ns").desc(), F.col("cf_ray").asc(), F.col("full_path").asc(), F.col("colo").asc()
    ).limit(k).select("ts", "http_status", "colo", "country", "http_method", "full_path", "latency_ms", "cf_ray")


def country_traffic(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest client countries with their mean latency (1 dp)."""
    ev = edge_events(spark, data_dir)
    agg = ev.groupBy("country").agg(
        F.count(F.lit(1)).alias("requests"), round_half_away(F.avg("latency_ms"), 1).alias("avg_latency_ms")
    )
    return agg.orderBy(F.col("requests").desc(), F.col("country").asc()).limit(k)


def colo_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: requests and the number of distinct countries served."""
    ev = edge_events(spark, data_dir)
    return ev.groupBy("colo").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("country").alias("countries_served")
    )


def _js_number(text: str) -> float:
    """JavaScript ``Number(text)`` for the forms a query parameter takes; NaN when unreadable."""
    t = text.strip()
    if t == "":
        return 0.0
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return float(t)
    if re.fullmatch(r"[+-]?Infinity", t):
        return float("-inf") if t.startswith("-") else float("inf")
    for prefix, base in (("0x", 16), ("0o", 8), ("0b", 2)):
        if t[:2].lower() == prefix:
            try:
                return float(int(t[2:], base))
            except ValueError:
                return float("nan")
    return float("nan")


def parse_window_minutes(window) -> float:
    """Stats window in minutes: absent or not a finite number → 5; else clamped to [1, 60]."""
    value = float("nan") if window is None else _js_number(str(window))
    if not math.isfinite(value):
        value = DEFAULT_WINDOW_MINUTES
    return min(MAX_WINDOW_MINUTES, max(MIN_WINDOW_MINUTES, value))


def colo_stats(spark: SparkSession, data_dir: str, colo: str | None = None, window=None, now=None, k: int = 20) -> DataFrame:
    """Stats for one location over a trailing window: requests, p95 and errors per route, top ``k``.

    Without ``colo`` it is the location of the newest request that has a valid one (``DEV`` if none has).
    """
    if colo is not None and not COLO_PATTERN.fullmatch(colo):
        raise ValueError(f"invalid location: {colo!r}")
    minutes = parse_window_minutes(window)
    ev = edge_events(spark, data_dir)
    if now is None or colo is None:
        located = F.when(F.col("colo").rlike(f"^(?:{COLO_PATTERN.pattern})\\z"), F.struct((-F.col("ts_ns")).alias("age"), "colo"))
        newest = ev.agg(F.max("ts").alias("now"), F.min(located)["colo"].alias("colo")).first()
        now, colo = now or newest.now, colo or newest.colo or "DEV"
    if now is None:
        return spark.createDataFrame(
            [], "path_group string, requests bigint, p95_ms double, errors bigint, window_minutes double"
        )
    since = now - timedelta(minutes=minutes)
    sel = _in_range(ev, since.astimezone(timezone.utc)).where((F.col("colo") == colo) & (F.col("ts") > F.lit(since)))
    sel = sel.select("path_group", "latency_ms", "http_status")
    stats = sel.groupBy("path_group").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("http_status") >= 400).alias("errors")
    )
    p = exact_percentiles(sel, ["path_group"], "latency_ms", {"p95_ms": 0.95})
    out = stats.join(p, "path_group", "left").select(
        "path_group", "requests", "p95_ms", "errors", F.lit(float(minutes)).alias("window_minutes")
    )
    return out.orderBy(F.col("p95_ms").desc_nulls_last(), F.col("path_group").asc()).limit(k)


def apply_edge_retention(spark: SparkSession, data_dir: str, now=DEFAULT_RETENTION_NOW, table: str | None = None) -> DataFrame:
    """Enforce the 30-day lifetime of the stored edge event table at ``now`` and return what it then holds.

    Only days with expired events are dropped or rewritten. Without ``table`` the events are first stored by day in a fresh folder.
    """
    columns = ["ts", "colo", "country", "http_method", "path_group", "http_status", "latency_ms", "bytes_out", "cf_ray", "ua", "full_path"]
    if table is None:
        table = run_folder(spark, "edge_events")
        write_append(edge_events(spark, data_dir).select(*columns), table, "ts", ["colo"])
    if not table_exists(spark, table):
        return edge_events(spark, data_dir).select(*columns).limit(0)
    return expire_stored(spark, table, "ts", edge_source.retention_cutoff(now), f"{edge_source.EDGE_TTL.days} days",
                         run_folder(spark, "edge_staging")).select(*columns)


# Line-protocol layout of an edge event: measurement, tag columns, and field columns with their kind.
EDGE_MEASUREMENT = "worker_events"
EDGE_TAGS = ["colo", "country", "http_method"]
EDGE_FIELDS = {
    "bytes_out": "int", "cf_ray": "string", "full_path": "string", "http_status": "int",
    "latency_ms": "float", "path_group": "string", "ua": "string",
}


def export_edge_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shaped edge events as line-protocol text (``write_line_protocol`` writes them as text files)."""
    from signalfold.sources.line_protocol import to_line

    ev = edge_events(spark, data_dir)
    return ev.select("ts_ns", to_line(EDGE_MEASUREMENT, EDGE_TAGS, EDGE_FIELDS, "ts_ns").alias("line"))


def write_line_protocol(lines: DataFrame, path: str) -> None:
    """Write line-protocol lines as text files."""
    lines.select("line").write.mode("overwrite").text(path)


# The same reports as DuckDB SQL, used to check them; tables are registered as views by name.
SHAPED_EDGE_EVENTS_SQL = """
SELECT make_timestamp(ts_ns // 1000) AS ts, ts_ns,
       coalesce(colo, 'DEV') AS colo, coalesce(country, 'XX') AS country, http_method,
       coalesce(nullif(array_to_string(list_transform(string_split(url_path, '/')[1:9], lambda s:
           CASE WHEN s = '' THEN s
                WHEN regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN ':uuid'
                WHEN regexp_full_match(s, '[0-9]+') THEN ':id'
                WHEN regexp_full_match(s, '[0-9a-fA-F]{16,}') THEN ':hex'
                ELSE s END), '/'), ''), '/') AS path_group,
       CAST(http_status AS BIGINT) AS http_status, latency_ms
FROM edge_requests
"""

EDGE_REQUESTS_PER_MINUTE_BY_COLO_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL})
SELECT date_trunc('minute', ts) AS minute, colo, count(*) AS requests FROM ev GROUP BY 1, 2
"""

EDGE_ERROR_RATE_PER_MINUTE_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL})
SELECT date_trunc('minute', ts) AS minute, count(*) AS total, count(*) FILTER (WHERE http_status >= 400) AS errors,
       round(100.0 * count(*) FILTER (WHERE http_status >= 400) / count(*), 2) AS error_rate_pct
FROM ev GROUP BY 1
"""

COLO_REACH_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL})
SELECT colo, count(*) AS requests, count(DISTINCT country) AS countries_served FROM ev GROUP BY 1
"""

ROUTE_LATENCY_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL}),
stats AS (
  SELECT path_group, count(*) AS requests,
         round(quantile_cont(latency_ms, 0.5), 1) AS p50_ms,
         round(quantile_cont(latency_ms, 0.95), 1) AS p95_ms,
         round(quantile_cont(latency_ms, 0.99), 1) AS p99_ms
  FROM ev GROUP BY 1)
SELECT * FROM stats ORDER BY p95_ms DESC, path_group LIMIT 20
"""

EDGE_OVERVIEW_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL})
SELECT count(*) AS requests, round(quantile_cont(latency_ms, 0.95), 1) AS p95_ms,
       round(100.0 * count(*) FILTER (WHERE http_status >= 400) / greatest(count(*), 1), 2) AS error_rate,
       count(DISTINCT colo) AS colos
FROM ev
"""

EDGE_EVENTS_TABLE = "edge_events"


def stream_edge_events(spark: SparkSession, source: str, root: str, checkpoint: str) -> None:
    """Shape edge requests as they arrive and add them to ``root/edge_events``, by day (see :func:`apply_edge_retention`).

    Each micro-batch is clustered by location, country and method, then time (rows of one location
    sit together, so location filters skip row groups); a restart resumes from the checkpoint and a
    retried batch replaces its own files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        shaped = edge_source.shape_edge_events(batch).select("*", F.to_date("ts").alias("day"), F.lit(batch_id).alias("batch_id"))
        # range partitions keep locations contiguous and split a busy location over tasks by time
        keys = ["day", *edge_source.EDGE_CLUSTER_KEYS]
        overwrite_partitions(shaped.repartitionByRange(*keys).sortWithinPartitions(*keys), f"{root}/{EDGE_EVENTS_TABLE}", ["day", "batch_id"])

    run_available(stream_table(spark, source), write, checkpoint)


def read_edge_events(spark: SparkSession, root: str) -> DataFrame:
    """The edge event table written by :func:`stream_edge_events`."""
    schema = edge_source.shape_edge_events(spark.createDataFrame([], read_edge_request_schema())).schema
    return read_partitions(spark, f"{root}/{EDGE_EVENTS_TABLE}", schema, StructField("day", DateType()), StructField("batch_id", IntegerType()))


def read_edge_request_schema() -> str:
    """Schema of raw edge requests, for reading an empty stream table."""
    return ("ray_id string, ts_ns bigint, colo string, country string, http_method string, url_path string, "
            "url_query string, http_status int, latency_ms double, content_length string, user_agent string")

EDGE_REQUESTS_PER_MINUTE_BY_COUNTRY_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL})
SELECT date_trunc('minute', ts) AS minute, country, count(*) AS requests FROM ev GROUP BY 1, 2
"""

ROUTE_P95_PER_MINUTE_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL})
SELECT date_trunc('minute', ts) AS minute, path_group, round(quantile_cont(latency_ms, 0.95), 1) AS p95_ms
FROM ev GROUP BY 1, 2
"""

SLOWEST_ROUTES_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL}),
stats AS (
  SELECT path_group, count(*) AS requests, round(avg(latency_ms), 1) AS avg_ms,
         round(quantile_cont(latency_ms, 0.95), 1) AS p95_ms, round(max(latency_ms), 1) AS max_ms
  FROM ev GROUP BY 1)
SELECT * FROM stats ORDER BY p95_ms DESC, path_group LIMIT 10
"""

COUNTRY_TRAFFIC_SQL = f"""
WITH ev AS ({SHAPED_EDGE_EVENTS_SQL})
SELECT country, count(*) AS requests, round(avg(latency_ms), 1) AS avg_latency_ms
FROM ev GROUP BY 1 ORDER BY requests DESC, country LIMIT 20
"""
