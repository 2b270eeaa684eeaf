"""The continuous rollups as jobs: stream the source table into the rollup and return the rollup.

Each call without ``root`` runs into a fresh folder below ``spark.checkpoint.dir``; pass ``root``
(and optionally ``checkpoint``) to keep a rollup current across runs — a rerun picks up only new
source files and the table it returns still covers every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.functions.time import bucket
from signalfold.operators import sketch
from signalfold.session import run_folder
from signalfold.sources.tables import read_schema, table_path
from signalfold.streaming import flows


def _run(spark: SparkSession, data_dir: str, table: str, flow: flows.Flow, root: str | None,
         checkpoint: str | None) -> DataFrame:
    root = root or run_folder(spark, flow.name)
    flow.run_stream(spark, table_path(data_dir, table), root, checkpoint or f"{root}/_checkpoint")
    return flow.read(spark, root, read_schema(spark, data_dir, table))


def access_statistics_flow(spark: SparkSession, data_dir: str, root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Per status and minute: client count and size statistics of the accepted access lines."""
    return _run(spark, data_dir, "access_lines", flows.ACCESS_STATISTICS, root, checkpoint)


def token_usage_1m_flow(spark: SparkSession, data_dir: str, root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Per model and minute: LLM calls and summed input and output tokens, kept by a stream."""
    return _run(spark, data_dir, "trace_spans", flows.TOKEN_USAGE_1M, root, checkpoint)


def model_status_1m_flow(spark: SparkSession, data_dir: str, root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Per model, span status and minute: LLM calls, kept by a stream."""
    return _run(spark, data_dir, "trace_spans", flows.MODEL_STATUS_1M, root, checkpoint)


def operation_throughput_30s_flow(spark: SparkSession, data_dir: str, root: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Per span name, kind and 30-second window: span count, kept by a stream."""
    return _run(spark, data_dir, "trace_spans", flows.OPERATION_THROUGHPUT_30S, root, checkpoint)


MODEL_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
HTTP_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
SCOPE_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9}


def model_latency_sketches(spark: SparkSession, data_dir: str, root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """The stored per-model, per-minute sketch table (``model, time_window, request_count, sketch``)."""
    return _run(spark, data_dir, "trace_spans", flows.MODEL_LATENCY_1M, root, checkpoint)


def model_latency_1m_flow(spark: SparkSession, data_dir: str, root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Per model and minute: LLM calls and p50/p95/p99 latency (ms) read from a stored sketch."""
    table = model_latency_sketches(spark, data_dir, root, checkpoint)
    out = flows.with_quantiles(table, ["model"], MODEL_QUANTILES)
    return out.select("model", "time_window", "request_count", *MODEL_QUANTILES)


def http_latency_30s_flow(spark: SparkSession, data_dir: str, root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Per server operation and 30-second window: requests and p50/p90/p99 latency (ms) from a sketch."""
    table = _run(spark, data_dir, "trace_spans", flows.HTTP_LATENCY_30S, root, checkpoint)
    out = flows.with_quantiles(table, ["span_name"], HTTP_QUANTILES)
    return out.select("span_name", "time_window", "request_count", *HTTP_QUANTILES)


def scope_latency_30s_flow(spark: SparkSession, data_dir: str, scope: str = flows.DEFAULT_SCOPE,
                           root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Per operation of one instrumentation scope and 30-second window: p50/p90 latency (ms) from a sketch."""
    table = _run(spark, data_dir, "trace_spans", flows.scope_latency_flow(scope), root, checkpoint)
    out = flows.with_quantiles(table, ["span_name"], SCOPE_QUANTILES)
    return out.select("span_name", "time_window", *SCOPE_QUANTILES)


def rollup_sketches(table: DataFrame, keys: list[str], width_s: float) -> DataFrame:
    """Merge stored sketches into coarser windows: lift to the highest level, add, collapse again."""
    coarse = table.select(*keys, bucket("time_window", width_s).alias("time_window"), "request_count", "sketch")
    k = [*keys, "time_window"]
    counts = coarse.groupBy(*k).agg(F.sum("request_count").cast("long").alias("request_count"))
    merged = sketch.to_state(sketch.collapse(sketch.from_state(coarse, k), k), k)
    return sketch._null_safe_join(counts, merged, k)


def rollup_latency_sketches(spark: SparkSession, data_dir: str, width_s: float = 3600,
                            sketches: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Per model and coarser window, quantiles read from the merged per-minute sketches.

    The stream keeps the minute sketches current below ``root`` (a fresh folder if none is given), and the coarser ones are stored beside them: after
    new spans only the days that changed are merged again. ``sketches``, if given, are merged as they are.
    """
    if sketches is not None:
        rolled = rollup_sketches(sketches, ["model"], width_s)
    else:
        if 86_400 % width_s:
            raise ValueError("windows must divide a day evenly")
        root, flow = root or run_folder(spark, "latency_rollup"), flows.MODEL_LATENCY_1M
        flow.run_stream(spark, table_path(data_dir, "trace_spans"), root, f"{root}/_checkpoint")
        minutes = flow.table(spark, root, read_schema(spark, data_dir, "trace_spans"))
        rolled = minutes.roll_up(spark, f"{root}/every_{width_s:g}_s", lambda rows: rollup_sketches(rows, ["model"], width_s))
    out = flows.with_quantiles(rolled, ["model"], MODEL_QUANTILES)
    return out.select("model", "time_window", "request_count", *MODEL_QUANTILES)
