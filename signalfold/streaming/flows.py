"""Continuous aggregations ("flows") with one definition for batch and stream.

A flow is a *partial* aggregate, computed per micro-batch, and a *merge* that combines partial rows into the stored table: one
row per key and window. :mod:`signalfold.streaming.windows` keeps that table: recent windows are state that each batch merges into, older
days are closed and rewritten only for late rows. The table equals the batch form ``merge(partial(all rows))``, whatever the batches,
retries and restarts, and however late a row arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.functions.time import bucket
from signalfold.operators import sketch
from signalfold.sources import logs
from signalfold.sources import spans as spans_source
from signalfold.streaming.sinks import run_available, stream_table
from signalfold.streaming.windows import WindowTable


@dataclass(frozen=True)
class Flow:
    """A continuous aggregation: rows → partial rows (per batch) → stored table → what readers see.

    ``unfold`` turns stored rows back into partial rows; counts, sums and extremes are partial rows as they are.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame] = lambda stored: stored
    unfold: Callable[[DataFrame], DataFrame] = lambda stored: stored

    def batch(self, source: DataFrame) -> DataFrame:
        return self.report(self.merge(self.partial(self.prepare(source))))

    def table(self, spark: SparkSession, root: str, source_schema) -> WindowTable:
        """The table of this flow below ``root``."""
        schema = self.merge(self.partial(self.prepare(spark.createDataFrame([], source_schema)))).schema
        return WindowTable(f"{root}/{self.name}", schema, self.merge, self.unfold)

    def write_batch(self, batch: DataFrame, batch_id: int, root: str) -> None:
        """Add one micro-batch to the table below ``root``; the same batch again changes nothing."""
        self.table(batch.sparkSession, root, batch.schema).write(self.partial(self.prepare(batch)), batch_id)

    def run_stream(self, spark: SparkSession, source_path: str, root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
        stream = stream_table(spark, source_path, max_files_per_trigger)
        run_available(stream, lambda batch, batch_id: self.write_batch(batch, batch_id, root), checkpoint)

    def stored(self, spark: SparkSession, root: str, source_schema) -> DataFrame:
        """The stored table: one row per key and window."""
        return self.table(spark, root, source_schema).read(spark)

    def read(self, spark: SparkSession, root: str, source_schema) -> DataFrame:
        return self.report(self.stored(spark, root, source_schema))


# --- access statistics --------------------------------------------------------------------------

def _access_prepare(lines: DataFrame) -> DataFrame:
    parsed = logs.parse_access_log(lines)
    return parsed.where(F.col(logs.REJECT_COLUMN).isNull()).select(*logs.ACCESS_LOG_COLUMNS)


def _access_partial(rows: DataFrame) -> DataFrame:
    return rows.groupBy("status", bucket("access_time", 60).alias("time_window")).agg(
        F.count("client").alias("total_logs"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.sum("size").alias("sum_size"),
        F.count("size").alias("count_size"),
        F.count_if(F.col("size") > 550).alias("high_size_count"),
        F.current_timestamp().alias("update_at"),
    )


def _access_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("status", "time_window").agg(
        F.sum("total_logs").cast("long").alias("total_logs"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        F.sum("sum_size").alias("sum_size"),
        F.sum("count_size").alias("count_size"),
        F.sum("high_size_count").cast("double").alias("high_size_count"),
        F.max("update_at").alias("update_at"),
    )


def _access_report(stored: DataFrame) -> DataFrame:
    return stored.select("status", "time_window", "total_logs", "min_size", "max_size",
                         F.try_divide("sum_size", "count_size").alias("avg_size"), "high_size_count", "update_at")


ACCESS_STATISTICS = Flow("access_statistics", _access_prepare, _access_partial, _access_merge, _access_report)


# --- LLM token usage, status and latency --------------------------------------------------------

def _llm_prepare(spans: DataFrame) -> DataFrame:
    return spans_source.llm_spans(spans).select(
        "model", "span_status_code", "timestamp", "duration_nano", "input_tokens", "output_tokens"
    )


def _token_partial(rows: DataFrame) -> DataFrame:
    return rows.groupBy("model", bucket("timestamp", 60).alias("time_window")).agg(
        F.count("model").alias("request_count"),
        F.sum(F.col("input_tokens").cast("double")).alias("total_input_tokens"),
        F.sum(F.col("output_tokens").cast("double")).alias("total_output_tokens"),
    )


def _token_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("model", "time_window").agg(
        F.sum("request_count").cast("long").alias("request_count"),
        F.sum("total_input_tokens").alias("total_input_tokens"),
        F.sum("total_output_tokens").alias("total_output_tokens"),
    )


TOKEN_USAGE_1M = Flow("token_usage_1m", _llm_prepare, _token_partial, _token_merge)


def _status_partial(rows: DataFrame) -> DataFrame:
    return rows.groupBy(
        "model", F.col("span_status_code").alias("span_status"), bucket("timestamp", 60).alias("time_window")
    ).agg(F.count("model").alias("request_count"))


def _status_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("model", "span_status", "time_window").agg(
        F.sum("request_count").cast("long").alias("request_count")
    )


MODEL_STATUS_1M = Flow("model_status_1m", _llm_prepare, _status_partial, _status_merge)


def _sketch_partial(keys: list[str], width_s: float, count_col: str | None):
    """Partial rows of a latency sketch flow: level-0 bucket counts plus the request count."""

    def partial(rows: DataFrame) -> DataFrame:
        w = rows.select(*keys, bucket("timestamp", width_s).alias("time_window"), "duration_nano")
        k = [*keys, "time_window"]
        ok = (F.col("duration_nano").isNotNull()) & (F.col("duration_nano") >= 0)
        counted = F.count(keys[0]) if count_col else F.lit(0).cast("long")
        return w.groupBy(*k, F.lit(0).alias("level"), F.when(ok, sketch.bucket_index("duration_nano")).alias("i"), ok.alias("_ok")).agg(
            F.count_if(ok).alias("n"), counted.alias("requests")
        )

    return partial


def sketch_table(parts: DataFrame, keys: list[str], count_col: str | None) -> DataFrame:
    """Merged partial rows → one stored sketch (and request count) per key and window."""
    k = [*keys, "time_window"]
    rows = parts.where(F.col("_ok")).groupBy(*k, "level", "i").agg(F.sum("n").alias("n"))
    state = sketch.to_state(sketch.collapse(rows, k), k)
    if count_col is None:
        return state
    counts = parts.groupBy(*k).agg(F.sum("requests").cast("long").alias(count_col))
    return sketch._null_safe_join(counts, state, k)


def _sketch_unfold(keys: list[str], count_col: str | None):
    """Stored sketches as partial rows: their buckets, and the request counts in rows of their own."""

    def unfold(stored: DataFrame) -> DataFrame:
        k = [*keys, "time_window"]
        none = F.lit(0).cast("long")
        buckets = sketch.from_state(stored, k).select("*", F.lit(True).alias("_ok"), none.alias("requests"))
        if count_col is None:
            return buckets
        counts = stored.select(*k, F.lit(0).alias("level"), F.lit(None).cast("long").alias("i"), none.alias("n"), F.lit(False).alias("_ok"),
                               F.col(count_col).alias("requests"))
        return buckets.unionByName(counts)

    return unfold


def _sketch_merge(keys: list[str], count_col: str | None):
    def merge(parts: DataFrame) -> DataFrame:
        return sketch_table(parts, keys, count_col)

    return merge


def _server_prepare(spans: DataFrame) -> DataFrame:
    return spans.where(F.col("span_kind") == "SPAN_KIND_SERVER").select("span_name", "timestamp", "duration_nano")


def scope_prepare(scope: str):
    """Rows of one instrumentation scope, for the scope latency flow."""
    def prepare(spans: DataFrame) -> DataFrame:
        return spans.where(F.col("scope_name") == scope).select("span_name", "timestamp", "duration_nano")

    return prepare


def sketch_flow(name: str, prepare: Callable[[DataFrame], DataFrame], keys: list[str], width_s: float, count_col: str | None) -> Flow:
    """A flow that keeps one latency sketch (and, in ``count_col``, the number of rows) per key and window."""
    return Flow(name, prepare, _sketch_partial(keys, width_s, count_col), _sketch_merge(keys, count_col), unfold=_sketch_unfold(keys, count_col))


MODEL_LATENCY_1M = sketch_flow("model_latency_1m", _llm_prepare, ["model"], 60, "request_count")
HTTP_LATENCY_30S = sketch_flow("http_latency_30s", _server_prepare, ["span_name"], 30, "request_count")
DEFAULT_SCOPE = "opentelemetry.instrumentation.django"


def scope_latency_flow(scope: str = DEFAULT_SCOPE) -> Flow:
    """The 30-second latency sketch flow for one instrumentation scope."""
    return sketch_flow("scope_latency_30s", scope_prepare(scope), ["span_name"], 30, None)


# --- span throughput -----------------------------------------------------------------------------

def _all_spans(spans: DataFrame) -> DataFrame:
    return spans.select("span_name", "span_kind", "timestamp")


def _throughput_partial(rows: DataFrame) -> DataFrame:
    return rows.groupBy("span_name", "span_kind", bucket("timestamp", 30).alias("time_window")).agg(
        F.count("span_name").alias("total_count")
    )


def _throughput_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("span_name", "span_kind", "time_window").agg(F.sum("total_count").cast("long").alias("total_count"))


OPERATION_THROUGHPUT_30S = Flow("operation_throughput_30s", _all_spans, _throughput_partial, _throughput_merge)


def token_usage_batch(spans: DataFrame) -> DataFrame:
    """Batch form of the per-minute token usage rollup."""
    return TOKEN_USAGE_1M.batch(spans)


def model_status_batch(spans: DataFrame) -> DataFrame:
    """Batch form of the per-minute model status rollup."""
    return MODEL_STATUS_1M.batch(spans)


def with_quantiles(table: DataFrame, keys: list[str], qs: dict[str, float], scale: float = 1e6) -> DataFrame:
    """Stored sketches → the same rows with quantile columns (e.g. nanoseconds read as milliseconds)."""
    k = [*keys, "time_window"]
    q = sketch.quantiles(sketch.from_state(table, k), k, qs, scale=scale)
    return sketch._null_safe_join(table, q, k)
