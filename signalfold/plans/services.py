"""Service reports over traces: which service calls which, and where operations spend their own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold.functions.time import idiv
from signalfold.operators.traces import span_chains
from signalfold.sources.spans import ERROR_STATUSES
from signalfold.sources.tables import read_table

# A span's children are put into this many slices of its time, so a span with very many children is spread over tasks.
TIME_SLICES = 1024
LAST_NS = (1 << 63) - 1
SPAN_EVENTS = "array<struct<name: string, attributes: map<string, string>>>"


def _spans(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Some columns of every span, exported copies counted once."""
    spans = read_table(spark, data_dir, "trace_spans").select("trace_id", "span_id", "parent_span_id", *columns)
    return spans.dropDuplicates(["trace_id", "span_id"])


def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily service map: calls, errors, traces and mean duration (ms) for each pair of caller and callee.

    A call is a span whose parent span belongs to another service; it counts on its own UTC day.
    """
    spans = _spans(spark, data_dir, "service_name", "timestamp", "duration_nano", "span_status_code")
    callers = spans.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service_name").alias("caller"))
    calls = spans.where(F.col("parent_span_id") != "").join(callers, ["trace_id", "parent_span_id"])
    calls = calls.where(F.col("caller") != F.col("service_name"))
    return calls.groupBy(F.to_date("timestamp").alias("day"), "caller", F.col("service_name").alias("callee")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("span_status_code").isin(*ERROR_STATUSES)).alias("errors"),
        F.count_distinct("trace_id").alias("traces"),
        (F.avg("duration_nano") / 1e6).alias("mean_ms"),
    )


def covered_time(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Nanoseconds covered by at least one interval, as ``covered`` for each group of ``keys``.

    ``intervals`` hold ``slice, lo, hi`` with ``lo < hi``; slices cut a group by ``lo``, in order. An interval adds what
    lies beyond the furthest end before it, which is looked up within its slice and across the earlier slices.
    """
    starts = intervals.groupBy(*keys, "slice", "lo").agg(F.max("hi").alias("hi"))
    earlier = Window.partitionBy(*keys, "slice").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    inside = starts.withColumn("reached", F.max("hi").over(earlier))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = starts.groupBy(*keys, "slice").agg(F.max("hi").alias("end")).select(
        *keys, "slice", F.max("end").over(before).alias("reached_before"))
    # greatest() passes over nulls: the first interval of all has nothing before it
    begin = F.greatest("lo", "reached", "reached_before")
    return inside.join(slices, [*keys, "slice"]).groupBy(*keys).agg(
        F.sum(F.greatest(F.col("hi") - begin, F.lit(0))).alias("covered"))


def operation_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation: spans, summed duration, and the part of it during which no child span ran.

    Children that overlap count once, and only while their parent runs.
    """
    spans = _spans(spark, data_dir, "service_name", "span_name", "start_ns", "duration_nano").select(
        "*", F.greatest("duration_nano", F.lit(0)).alias("lasted"))
    spans = spans.withColumn("end_ns", F.coalesce(F.try_add("start_ns", "lasted"), F.lit(LAST_NS)))
    parents = spans.where(F.col("lasted") > 0).select(
        "trace_id", F.col("span_id").alias("parent_span_id"), F.col("start_ns").alias("from_ns"), F.col("end_ns").alias("to_ns"))
    children = spans.where((F.col("parent_span_id") != "") & (F.col("parent_span_id") != F.col("span_id")))
    inside = children.select("trace_id", "parent_span_id", "start_ns", "end_ns").join(parents, ["trace_id", "parent_span_id"]).select(
        "trace_id", F.col("parent_span_id").alias("span_id"), "from_ns", "to_ns",
        F.greatest("start_ns", "from_ns").alias("lo"), F.least("end_ns", "to_ns").alias("hi")).where(F.col("lo") < F.col("hi"))
    width = idiv(F.col("to_ns") - F.col("from_ns"), TIME_SLICES) + 1
    covered = covered_time(inside.withColumn("slice", idiv(F.col("lo") - F.col("from_ns"), width)), ["trace_id", "span_id"])
    timed = spans.join(covered, ["trace_id", "span_id"], "left")
    own = F.col("lasted") - F.coalesce("covered", F.lit(0))
    per = timed.groupBy("service_name", "span_name").agg(
        F.count(F.lit(1)).alias("spans"),
        # decimals: sums of nanoseconds outgrow a long
        (F.sum(F.col("lasted").cast("decimal(20,0)")).cast("double") / 1e6).alias("total_ms"),
        (F.sum(own.cast("decimal(20,0)")).cast("double") / 1e6).alias("self_ms"),
    )
    whole = per.agg(F.sum("self_ms").alias("whole"))
    share = F.when(F.col("whole") != 0, 100.0 * F.col("self_ms") / F.col("whole"))
    return per.join(F.broadcast(whole)).select("service_name", "span_name", "spans", "total_ms", "self_ms", share.alias("self_pct"))


def _error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records written in each trace, identical records counted once."""
    errors = read_table(spark, data_dir, "log_records").where((F.lower("severity_text") == "error") & F.col("trace_id").isNotNull())
    columns = [c for c in errors.columns if c != "log_attributes"]
    once = errors.select(*columns, F.array_sort(F.map_entries("log_attributes")).alias("attributes")).distinct()
    return once.groupBy("trace_id").agg(F.count(F.lit(1)).alias("error_logs"))


def failed_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace with a failed span, and the span where the failure began.

    That origin is a failed span with no failed span below it; of several, the one that started first. ``reached_root`` says
    whether every span above it failed too. If failed spans call each other in a loop, each lies below another; where no
    other failed span is free of failures below, the first of them counts as the origin.

    Only traces with a failure are put into trees. A span's failures above and below are found by joins on the span key, so a
    trace that holds a large part of all spans spreads over tasks.
    """
    exceptions = F.filter(F.from_json("span_events", SPAN_EVENTS), lambda event: event["name"] == "exception")
    failed = F.coalesce(F.col("span_status_code").isin(*ERROR_STATUSES), F.lit(False))
    spans = read_table(spark, data_dir, "trace_spans").select(
        "trace_id", "span_id", "parent_span_id", "start_ns", "service_name", "span_name", failed.alias("failed"),
        F.when(failed, F.try_element_at(F.get(exceptions, 0)["attributes"], F.lit("exception.type"))).alias("exception_type"),
    ).dropDuplicates(["trace_id", "span_id"])
    spans = spans.join(spans.where("failed").select("trace_id").distinct(), "trace_id", "left_semi").checkpoint()
    failures = spans.where("failed").select("trace_id", "span_id", "failed")

    chains = span_chains(spans).drop("parent_span_id", "orphan").join(failures, ["trace_id", "span_id"], "left_semi")
    upwards = chains.select(
        "trace_id", "start_ns", F.col("span_id").alias("origin_span_id"), F.element_at("chain", -1).alias("root_span_id"),
        F.posexplode("chain").alias("above", "span_id")).join(failures, ["trace_id", "span_id"], "left")
    spread = upwards.groupBy("trace_id", "origin_span_id", "start_ns", "root_span_id").agg(
        F.max("above").alias("origin_depth"), F.every(F.col("failed").isNotNull()).alias("reached_root"))
    passed_on = upwards.where("above > 0 AND failed").select(
        "trace_id", F.col("span_id").alias("origin_span_id"), F.lit(True).alias("passed_on")).distinct()
    candidates = spread.join(passed_on, ["trace_id", "origin_span_id"], "left")
    found = candidates.groupBy("trace_id").agg(
        F.min_by(
            F.struct("origin_span_id", "root_span_id", "origin_depth", "reached_root"),
            F.struct(F.col("passed_on").isNotNull(), "start_ns", "origin_span_id")).alias("origin"),
        F.count(F.lit(1)).alias("failed_spans"),
    ).select("trace_id", "origin.*", "failed_spans")

    origins = spans.select(
        "trace_id", F.col("span_id").alias("origin_span_id"), F.col("service_name").alias("origin_service"),
        F.col("span_name").alias("origin_operation"), "exception_type")
    roots = spans.select(
        "trace_id", F.col("span_id").alias("root_span_id"), F.col("service_name").alias("root_service"),
        F.col("span_name").alias("root_operation"))
    whole = found.join(origins, ["trace_id", "origin_span_id"]).join(roots, ["trace_id", "root_span_id"])
    return whole.join(_error_logs(spark, data_dir), "trace_id", "left").select(
        "trace_id", "root_service", "root_operation", "origin_span_id", "origin_service", "origin_operation", "origin_depth",
        "exception_type", "failed_spans", "reached_root", F.coalesce("error_logs", F.lit(0)).alias("error_logs"))
