"""Trace browsing: headline numbers, volume, slow spans, waterfall, tree placement and trace search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold.functions.time import bucket
from signalfold.operators import traces as trace_ops
from signalfold.sources import spans as spans_source
from signalfold.sources.tables import read_table, within


def trace_spans(spark: SparkSession, data_dir: str, trace_id: str = "") -> DataFrame:
    """All spans, or only one trace's when ``trace_id`` is given (an empty id turns the filter off)."""
    spans = read_table(spark, data_dir, "trace_spans")
    return spans.where(F.col("trace_id") == trace_id) if trace_id else spans


def _range(df: DataFrame, start=None, end=None) -> DataFrame:
    return within(df, "timestamp", start, end)


def span_overview(spark: SparkSession, data_dir: str, trace_id: str = "") -> DataFrame:
    """Spans, error spans, distinct traces and mean duration (ms), optionally for one trace."""
    spans = trace_spans(spark, data_dir, trace_id)
    return spans.agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("span_status_code") == "Error").alias("errors"),
        F.count_distinct("trace_id").alias("traces"),
        (F.avg("duration_nano") / 1e6).alias("avg_ms"),
    )


def span_volume_per_window(spark: SparkSession, data_dir: str, trace_id: str = "") -> DataFrame:
    """Spans per 30 seconds and error spans per minute, optionally for one trace."""
    spans = trace_spans(spark, data_dir, trace_id).select("timestamp", "span_status_code")
    # One pass: every span counts in its 30 s window, error spans also in their minute.
    tagged = spans.select(
        F.explode(
            F.array(
                F.struct(F.lit("spans").alias("kind"), bucket("timestamp", 30).alias("time_window")),
                F.when(F.col("span_status_code") == "Error",
                       F.struct(F.lit("errors").alias("kind"), bucket("timestamp", 60).alias("time_window"))),
            )
        ).alias("w")
    ).where(F.col("w").isNotNull())
    return tagged.groupBy("w.kind", "w.time_window").agg(F.count(F.lit(1)).alias("count"))


def top_operations(spark: SparkSession, data_dir: str, trace_id: str = "", k: int = 30) -> DataFrame:
    """The ``k`` most frequent operations by name, service and kind, with mean and max duration."""
    spans = trace_spans(spark, data_dir, trace_id)
    agg = spans.groupBy("span_name", "service_name", "span_kind").agg(
        F.count(F.lit(1)).alias("count"),
        (F.avg("duration_nano") / 1e6).alias("avg_ms"),
        (F.max("duration_nano") / 1e6).alias("max_ms"),
    )
    return agg.orderBy(
        F.col("count").desc(), F.col("span_name").asc(), F.col("service_name").asc(), F.col("span_kind").asc()
    ).limit(k)


def slowest_spans(spark: SparkSession, data_dir: str, trace_id: str = "", k: int = 30) -> DataFrame:
    """The ``k`` slowest spans with trace, name, service, kind, duration and status."""
    spans = trace_spans(spark, data_dir, trace_id)
    top = spans.orderBy(F.col("duration_nano").desc(), F.col("trace_id").asc(), F.col("span_id").asc()).limit(k)
    return top.select(
        "timestamp", "trace_id", "span_id", "span_name", "service_name", "span_kind",
        (F.col("duration_nano") / 1e6).alias("duration_ms"), "span_status_code",
    )


def trace_waterfall(spark: SparkSession, data_dir: str, trace_id: str = "", start=None, end=None) -> DataFrame:
    """Rows of the chosen trace, or of the trace of the newest span in range, for a waterfall view.

    The newest span is found with a top-1 (no global sort) and joined back as a one-row broadcast
    semi join, so only the chosen trace's spans are read out.
    """
    spans = _range(read_table(spark, data_dir, "trace_spans"), start, end)
    if trace_id:
        chosen = spans.where(F.col("trace_id") == trace_id)
    else:
        newest = spans.orderBy(F.col("timestamp").desc(), F.col("trace_id").asc()).limit(1).select("trace_id")
        chosen = spans.join(F.broadcast(newest), "trace_id", "left_semi")
    status = F.when(F.col("span_status_code").isin(*spans_source.ERROR_STATUSES), F.lit(2)).otherwise(F.lit(0))
    return chosen.select(
        "trace_id", "span_id", F.coalesce(F.col("parent_span_id"), F.lit("")).alias("parent_span_id"),
        "service_name", "span_name",
        F.unix_millis("timestamp").alias("start_ms"),
        F.floor(F.col("duration_nano") / 1e6).cast("long").alias("duration_ms"),
        status.cast("int").alias("status_code"),
        spans_source.compact_json("span_events").alias("span_events"),
        spans_source.attr("gen_ai.request.model").alias("model"),
    )


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every span placed in its trace tree (depth, root, path, offset, orphan flag)."""
    return trace_ops.span_tree(read_table(spark, data_dir, "trace_spans"))


def trace_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct services and their operations, with span counts, for trace search menus."""
    spans = read_table(spark, data_dir, "trace_spans")
    return spans.groupBy("service_name", "span_name").agg(F.count(F.lit(1)).alias("spans"))


def find_traces(spark: SparkSession, data_dir: str, service: str = "chat-gateway", operation: str = "",
                start=None, end=None, k: int = 20) -> DataFrame:
    """The ``k`` newest traces with a span of ``service`` (and ``operation``) in range, with all their spans.

    The ranking keeps ``k`` rows (a top-k, not a sort of all traces); the ranked ids are then a
    bounded broadcast side of the join back to the spans.
    """
    spans = read_table(spark, data_dir, "trace_spans")
    hits = _range(spans, start, end).where(F.col("service_name") == service)
    if operation:
        hits = hits.where(F.col("span_name") == operation)
    newest = hits.groupBy("trace_id").agg(F.max("timestamp").alias("_newest"))
    top = newest.orderBy(F.col("_newest").desc(), F.col("trace_id").asc()).limit(k)
    ranked = top.select(
        "trace_id",
        # k rows only: ranking them in one partition is trivial.
        F.row_number().over(Window.orderBy(F.col("_newest").desc(), F.col("trace_id").asc())).cast("int").alias("trace_rank"),
    )
    out = spans.join(F.broadcast(ranked), "trace_id")
    return out.select(
        "trace_rank", "trace_id", "span_id", "parent_span_id", "service_name", "span_name", "timestamp", "duration_nano"
    )


# The same reports as DuckDB SQL, used to check them; tables are registered as views by name.
TRACE_CATALOG_SQL = "SELECT service_name, span_name, count(*) AS spans FROM trace_spans GROUP BY 1, 2"

SPAN_OVERVIEW_SQL = """
SELECT count(*) AS spans, count(*) FILTER (WHERE span_status_code = 'Error') AS errors,
       count(DISTINCT trace_id) AS traces, avg(duration_nano) / 1e6 AS avg_ms
FROM trace_spans
"""

TOP_OPERATIONS_SQL = """
SELECT span_name, service_name, span_kind, count(*) AS count, avg(duration_nano) / 1e6 AS avg_ms,
       max(duration_nano) / 1e6 AS max_ms
FROM trace_spans GROUP BY 1, 2, 3 ORDER BY count DESC, span_name, service_name, span_kind LIMIT 30
"""

SLOWEST_SPANS_SQL = """
SELECT timestamp, trace_id, span_id, span_name, service_name, span_kind, duration_nano / 1e6 AS duration_ms, span_status_code
FROM trace_spans ORDER BY duration_nano DESC, trace_id, span_id LIMIT 30
"""

SPAN_VOLUME_PER_WINDOW_SQL = """
SELECT 'spans' AS kind, time_bucket(INTERVAL 30 second, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time_window,
       count(*) AS count FROM trace_spans GROUP BY 1, 2
UNION ALL
SELECT 'errors', date_trunc('minute', timestamp), count(*) FROM trace_spans WHERE span_status_code = 'Error' GROUP BY 1, 2
"""

FIND_TRACES_SQL = """
WITH ranked AS (
  SELECT trace_id, CAST(row_number() OVER (ORDER BY max(timestamp) DESC, trace_id) AS INTEGER) AS trace_rank
  FROM trace_spans WHERE service_name = 'chat-gateway' GROUP BY trace_id
  ORDER BY max(timestamp) DESC, trace_id LIMIT 20)
SELECT r.trace_rank, s.trace_id, s.span_id, s.parent_span_id, s.service_name, s.span_name, s.timestamp, s.duration_nano
FROM trace_spans s JOIN ranked r USING (trace_id)
"""

TRACE_WATERFALL_SQL = """
WITH chosen AS (SELECT trace_id FROM trace_spans ORDER BY timestamp DESC, trace_id LIMIT 1)
SELECT trace_id, span_id, coalesce(parent_span_id, '') AS parent_span_id, service_name, span_name,
       epoch_us(timestamp) // 1000 AS start_ms, CAST(floor(duration_nano / 1e6) AS BIGINT) AS duration_ms,
       CASE WHEN span_status_code IN ('Error', 'STATUS_CODE_ERROR') THEN 2 ELSE 0 END AS status_code,
       TRY_CAST(span_events AS JSON)::VARCHAR AS span_events, span_attributes['gen_ai.request.model'] AS model
FROM trace_spans WHERE trace_id IN (SELECT trace_id FROM chosen)
"""
