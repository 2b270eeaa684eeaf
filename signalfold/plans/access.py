"""Web access logs: ingest presets, the merged access table and access reports."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.functions.text import contains_word
from signalfold.functions.time import minute
from signalfold.session import run_folder
from signalfold.sources import logs
from signalfold.sources.io import expire_stored, table_exists
from signalfold.sources.tables import read_schema, read_table
from signalfold.streaming import ingest
from signalfold.streaming.sinks import overwrite_partitions, run_available, stream_table

PROXY_SOURCE = "proxy-access"
COMMON_SOURCE = "apache-access"


def _accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col(logs.REJECT_COLUMN).isNull()).select(*columns)


def _rejects(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col(logs.REJECT_COLUMN).isNotNull()).select(*columns, "raw_line", logs.REJECT_COLUMN)


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw access-log topic rows."""
    return read_table(spark, data_dir, "access_lines")


# --- the access-log topic, as a stream ---------------------------------------------------------

def ingest_access_log_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Stream every access line into the typed ``access_log`` table and return that table.

    Without ``root`` the run gets a fresh folder below ``spark.checkpoint.dir``; pass the same
    ``root`` and ``checkpoint`` again to resume where a previous run stopped.
    """
    root = root or run_folder(spark, "access_log")
    ingest.ingest_access_log(spark, ingest.access_lines_source(data_dir), root, checkpoint or f"{root}/_checkpoint")
    return ingest.read_access_log(spark, root)


def accepted_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the access-log stream accepts, computed in batch (same parse, same rows)."""
    return _accepted(logs.parse_access_log(access_lines(spark, data_dir)), logs.ACCESS_LOG_COLUMNS)


def requests_by_method_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted access-log requests per UTC minute and HTTP method (redelivered copies count)."""
    acc = accepted_access_log(spark, data_dir)
    return acc.groupBy(minute("access_time").alias("minute"), "method").agg(F.count(F.lit(1)).alias("requests"))


# --- presets over the raw lines ------------------------------------------------------------------

def proxy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy access lines parsed by the proxy preset, with reject reasons."""
    lines = access_lines(spark, data_dir).where(F.col("source") == PROXY_SOURCE)
    return logs.parse_proxy_log(lines)


def ingest_proxy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy access lines through the proxy preset (rejects: :func:`proxy_log_rejects`)."""
    return _accepted(proxy_log(spark, data_dir), logs.PROXY_LOG_COLUMNS)


def proxy_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy access lines the preset rejects, with the raw line and the reason."""
    return _rejects(proxy_log(spark, data_dir), [])


def server_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application JSON log lines parsed into server_log rows, with reject reasons."""
    return logs.parse_server_log(read_table(spark, data_dir, "server_logs"), keep=["line_no"])


def ingest_server_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted server_log rows: trace id, payload size, delay and time."""
    return _accepted(server_log(spark, data_dir), logs.SERVER_LOG_COLUMNS)


def topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All access lines parsed by the topic-log preset, with reject reasons."""
    return logs.parse_topic_log(access_lines(spark, data_dir))


def ingest_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted topic_log rows: dissected fields, the line time in UTC and the topic time."""
    return _accepted(topic_log(spark, data_dir), logs.TOPIC_LOG_COLUMNS)


def common_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-format access lines parsed by the common-log preset, with reject reasons."""
    lines = access_lines(spark, data_dir).where(F.col("source") == COMMON_SOURCE)
    return logs.parse_common_log(lines, keep=["received_at"])


def ingest_common_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-format lines through the common-log preset (raw copy: :func:`raw_common_log`)."""
    return _accepted(common_log(spark, data_dir), logs.COMMON_LOG_COLUMNS)


def raw_common_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input line unchanged with its ingest time, kept beside the parsed table."""
    lines = access_lines(spark, data_dir).where(F.col("source") == COMMON_SOURCE)
    return lines.select(F.col("line").alias("message"), F.col("received_at").alias("ingest_time"))


def bulk_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines read as bulk-document messages by the bulk-log preset, with reject reasons."""
    return logs.parse_bulk_log(access_lines(spark, data_dir))


def ingest_bulk_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted bulk_log rows: the request line kept whole, typed status and size."""
    return _accepted(bulk_log(spark, data_dir), logs.BULK_LOG_COLUMNS)


def ingest_json_logs(spark: SparkSession, data_dir: str, keys: list[tuple[str, bool]] = logs.JSON_LOG_KEYS) -> DataFrame:
    """Generic JSON log landing: one column for each of ``keys`` (a name, and whether it holds numbers), plus host and ingest time."""
    return logs.parse_json_logs(read_table(spark, data_dir, "server_logs"), keys, "message", keep_before=["host"], keep_after=["ingest_time"])


# --- one access table from three presets -------------------------------------------------------

MERGED_ACCESS_COLUMNS = ["source", "client", "method", "path", "status", "size", "time", "user_agent", "user"]


def merge_access_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic, common and bulk access logs in one table with shared names and a source tag.

    One scan of the lines: the three presets are matched side by side and each line yields one row
    per preset that accepts it (the common preset only reads common-format sources).
    """
    lines = access_lines(spark, data_dir)
    line = F.col("line")
    m, topic, t_checks = logs.topic_fields(lines, line, name="_t")
    m, common, c_checks = logs.common_fields(m, line, name="_c")
    m, bulk, b_checks = logs.bulk_fields(m, line, name="_b")

    def accepted(typed, checks):
        ok = line.isNotNull()
        for c, _ in checks:
            ok = ok & F.coalesce(typed[c].isNotNull() if isinstance(c, str) else c, F.lit(False))
        return ok

    null = F.lit(None).cast("string")
    request_line = bulk["request_line"]
    bulk_path = F.when(request_line.contains(" "), F.regexp_extract(request_line, "^(.*) [^ ]*\\z", 1)).otherwise(request_line)
    rows = [
        F.when(accepted(topic, t_checks), F.struct(
            F.lit("topic").alias("source"), topic["ip"].alias("client"), topic["method"].alias("method"),
            topic["path"].alias("path"), topic["status"].cast("long").alias("status"), topic["size"].cast("long").alias("size"),
            topic["datetime"].alias("time"), topic["user_agent"].alias("user_agent"), null.alias("user"))),
        F.when((F.col("source") == COMMON_SOURCE) & accepted(common, c_checks), F.struct(
            F.lit("common").alias("source"), common["ip_address"].alias("client"), common["http_method"].alias("method"),
            common["request_path"].alias("path"), common["status_code"].cast("long").alias("status"),
            common["response_size"].cast("long").alias("size"), common["request_time"].alias("time"),
            null.alias("user_agent"), common["user"].alias("user"))),
        F.when(accepted(bulk, b_checks), F.struct(
            F.lit("bulk").alias("source"), bulk["ip_address"].alias("client"), bulk["http_method"].alias("method"),
            bulk_path.alias("path"), bulk["status_code"].cast("long").alias("status"),
            bulk["response_size"].cast("long").alias("size"), bulk["timestamp"].alias("time"),
            bulk["user_agent"].alias("user_agent"), null.alias("user"))),
    ]
    exploded = m.select(F.explode(F.array(*rows)).alias("r")).where(F.col("r").isNotNull())
    return exploded.select(*[F.col(f"r.{c}").alias(c) for c in MERGED_ACCESS_COLUMNS])


# --- proxy + server details ----------------------------------------------------------------------

def slow_requests(spark: SparkSession, data_dir: str, term: str = "", k: int = 10) -> DataFrame:
    """The ``k`` slowest proxied requests by server delay, with proxy and server details.

    Both sides are reduced to one row per trace id before the join (combinable ``max_by`` /
    ``min_by``), so the join moves one row per trace and a repeated trace id cannot fan out.
    """
    server = ingest_server_log(spark, data_dir).where(F.col("trace_id").isNotNull() & F.col("delay").isNotNull())
    proxy = ingest_proxy_log(spark, data_dir).where(F.col("trace_id").isNotNull())
    if term:
        server = server.where(contains_word(F.col("trace_id"), term))
        proxy = proxy.where(contains_word(F.col("trace_id"), term))
    slowest = server.groupBy("trace_id").agg(
        F.max_by(
            F.struct("delay", "payload_size", F.col("timestamp").alias("server_time")),
            F.struct(F.col("delay"), (-F.unix_micros("timestamp")).alias("t")),
        ).alias("s")
    )
    first = proxy.groupBy("trace_id").agg(
        F.min_by(
            F.struct("access_time", "client", "endpoint", "status", "ua_platform"),
            F.struct("access_time", "client", "endpoint", "status", "ua_platform"),
        ).alias("p")
    )
    joined = slowest.join(first, "trace_id")
    out = joined.select(
        "trace_id", "s.delay", "s.payload_size", "s.server_time",
        "p.access_time", "p.client", "p.endpoint", "p.status", "p.ua_platform",
    )
    return out.orderBy(F.col("delay").desc(), F.col("trace_id").asc()).limit(k)


def access_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the access-statistics rollup: per status and minute, counts and size statistics
    of every accepted access line (the same definition the continuous rollup keeps current)."""
    from signalfold.streaming.flows import ACCESS_STATISTICS

    return ACCESS_STATISTICS.batch(access_lines(spark, data_dir))


def access_history(spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 4, 5, tzinfo=timezone.utc), ttl_days: int = 30,
                   root: str | None = None) -> DataFrame:
    """Daily access statistics over all time, from the stored per-minute rollup, beside the raw rows still kept.

    The stream adds each batch to the rollup and to the raw log table; then raw rows older than ``ttl_days`` before ``now`` are
    removed. The rollup keeps every window, so the statistics outlive the rows. Pass the same ``root`` again to go on from there.
    """
    from signalfold.streaming.flows import ACCESS_STATISTICS

    root = root or run_folder(spark, "access_history")
    raw, cutoff = f"{root}/access_log", now - timedelta(days=ttl_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        ACCESS_STATISTICS.write_batch(batch, batch_id, root)
        rows = _accepted(logs.parse_access_log(batch), logs.ACCESS_LOG_COLUMNS)
        overwrite_partitions(rows.select("*", F.to_date("access_time").alias("day"), F.lit(batch_id).alias("batch_id")), raw, ["day", "batch_id"])

    run_available(stream_table(spark, ingest.access_lines_source(data_dir)), write, f"{root}/_checkpoint")
    rollup = ACCESS_STATISTICS.stored(spark, root, read_schema(spark, data_dir, "access_lines"))
    statistics = rollup.groupBy(F.to_date("time_window").alias("day"), "status").agg(
        F.sum("total_logs").alias("total_logs"), F.min("min_size").alias("min_size"), F.max("max_size").alias("max_size"),
        F.try_divide(F.sum("sum_size"), F.sum("count_size")).alias("avg_size"), F.sum("high_size_count").alias("high_size_count"))
    if not table_exists(spark, raw):
        return statistics.withColumn("raw_rows", F.lit(0).cast("long"))
    left = expire_stored(spark, raw, "access_time", cutoff, f"{ttl_days} days", run_folder(spark, "access_log_staging"))
    kept = left.where(F.col("day") >= F.lit(cutoff.date())).groupBy("day", "status").agg(F.count(F.lit(1)).alias("raw_rows"))
    return statistics.join(kept, ["day", "status"], "left").withColumn("raw_rows", F.coalesce("raw_rows", F.lit(0)))


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of proxied requests per client platform (the agent text between " (" and "; ").

    One row per platform: requests and the percentage of all accepted proxy requests (2 dp).
    """
    from signalfold.functions.text import round_half_away

    counts = ingest_proxy_log(spark, data_dir).groupBy("ua_platform").agg(F.count(F.lit(1)).alias("requests"))
    total = F.col("total")
    return counts.join(F.broadcast(counts.agg(F.sum("requests").alias("total")))).select("ua_platform", "requests", round_half_away(100.0 * F.col("requests") / total, 2).alias("share_pct"))


def recent_proxy_requests(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` newest accepted proxy requests with their parsed fields (ties by client, uri order)."""
    rows = ingest_proxy_log(spark, data_dir)
    return rows.orderBy(F.col("access_time").desc(), F.col("client").asc(), F.col("endpoint").asc_nulls_last(),
                        F.col("trace_id").asc_nulls_last()).limit(k)


def recent_requests(spark: SparkSession, data_dir: str, method: str = "GET", k: int = 10) -> DataFrame:
    """The ``k`` newest accepted access-log requests of one HTTP method."""
    rows = accepted_access_log(spark, data_dir).where(F.col("method") == method)
    return rows.orderBy(F.col("access_time").desc(), F.col("client").asc(), F.col("uri").asc()).limit(k)
