"""LLM usage, cost, errors and conversations, from spans and log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.functions.text import contains_word, round_half_away
from signalfold.functions.time import minute
from signalfold.operators.frames import running_total
from signalfold.sources import spans as spans_source
from signalfold.sources.tables import read_table, within

# Prices in USD per million tokens used by the cost panels.
INPUT_PRICE = 0.15
OUTPUT_PRICE = 0.60


def llm_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """LLM call spans with model and token counts as columns."""
    return spans_source.llm_spans(read_table(spark, data_dir, "trace_spans"))


def _range(df: DataFrame, start=None, end=None, col: str = "timestamp") -> DataFrame:
    return within(df, col, start, end)


def llm_totals(spark: SparkSession, data_dir: str, start=None, end=None, input_price: float = INPUT_PRICE,
               output_price: float = OUTPUT_PRICE) -> DataFrame:
    """Calls, total tokens, cost (4 dp) and tokens per second over the range."""
    llm = _range(llm_spans(spark, data_dir), start, end)
    both = F.col("input_tokens") + F.col("output_tokens")
    agg = llm.agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(both).alias("total_tokens"),
        F.sum("input_tokens").alias("_in"),
        F.sum("output_tokens").alias("_out"),
        (F.max(F.unix_seconds("timestamp")) - F.min(F.unix_seconds("timestamp"))).alias("_secs"),
    )
    cost = (F.coalesce(F.col("_in"), F.lit(0)) * input_price + F.coalesce(F.col("_out"), F.lit(0)) * output_price) / 1e6
    return agg.select(
        "calls",
        "total_tokens",
        round_half_away(cost, 4).alias("cost_usd"),
        round_half_away(F.col("total_tokens") / F.greatest(F.coalesce(F.col("_secs"), F.lit(0)), F.lit(1)), 1).alias(
            "tokens_per_second"
        ),
    )


def llm_tokens_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input and output tokens per UTC minute across all models."""
    llm = llm_spans(spark, data_dir)
    return llm.groupBy(minute("timestamp").alias("minute")).agg(
        F.sum("input_tokens").alias("input_tokens"), F.sum("output_tokens").alias("output_tokens")
    )


def llm_model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: requests, token sums and means, and the output-to-input ratio."""
    llm = llm_spans(spark, data_dir)
    agg = llm.groupBy("model").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        round_half_away(F.avg("input_tokens"), 0).alias("avg_input"),
        round_half_away(F.avg("output_tokens"), 0).alias("avg_output"),
    )
    ratio = F.coalesce(F.col("output_tokens"), F.lit(0)) / F.greatest(F.coalesce(F.col("input_tokens"), F.lit(0)), F.lit(1))
    return agg.withColumn("output_input_ratio", round_half_away(ratio, 2))


def llm_avg_latency_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean LLM call latency (ms) per UTC minute and model."""
    llm = llm_spans(spark, data_dir)
    return llm.groupBy(minute("timestamp").alias("minute"), "model").agg(
        (F.avg("duration_nano") / 1e6).alias("avg_ms")
    )


def finish_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """LLM calls per whole finish-reason list, re-serialised as compact JSON."""
    llm = llm_spans(spark, data_dir)
    reason = spans_source.compact_json(spans_source.attr("gen_ai.response.finish_reasons"))
    return llm.groupBy(reason.alias("finish_reason")).agg(F.count(F.lit(1)).alias("count"))


def recent_llm_spans(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` newest LLM spans with model, status, rounded duration and tokens."""
    llm = llm_spans(spark, data_dir)
    top = llm.orderBy(F.col("timestamp").desc(), F.col("span_id").asc()).limit(k)
    return top.select(
        F.col("timestamp").alias("time"), "trace_id", "span_id", "model", "span_name",
        F.col("span_status_code").alias("status"),
        round_half_away(F.col("duration_nano") / 1e6, 0).alias("duration_ms"),
        "input_tokens", "output_tokens",
    )


# --- rollup-based reports -----------------------------------------------------------------------

def llm_cost(spark: SparkSession, data_dir: str, input_price: float = INPUT_PRICE,
             output_price: float = OUTPUT_PRICE) -> DataFrame:
    """Cost per model and minute window from the token rollup, per request, and cumulative over time.

    The running total is taken over one row per window (the rollup is already aggregated), so the
    single ordered pass it needs is as long as the time range, not the data.
    """
    from signalfold.streaming.flows import token_usage_batch

    usage = token_usage_batch(read_table(spark, data_dir, "trace_spans"))
    cost = (F.coalesce(F.col("total_input_tokens"), F.lit(0.0)) * input_price
            + F.coalesce(F.col("total_output_tokens"), F.lit(0.0)) * output_price) / 1e6
    rows = usage.select("model", "time_window", "request_count", cost.alias("cost_usd"))
    per_window = rows.groupBy("time_window").agg(F.sum("cost_usd").alias("_w"))
    running = running_total(per_window, "_w", "time_window", "cumulative_cost").drop("_w")
    out = rows.join(running, "time_window")
    return out.select(
        "model", "time_window", "cost_usd",
        round_half_away(F.col("cost_usd") / F.greatest(F.col("request_count"), F.lit(1)), 6).alias("cost_per_request"),
        "cumulative_cost",
    )


def llm_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error percentage per model and over all models ('*'), from the status rollup."""
    from signalfold.streaming.flows import model_status_batch

    status = model_status_batch(read_table(spark, data_dir, "trace_spans"))
    is_err = F.col("span_status") == "STATUS_CODE_ERROR"
    both = status.select(
        F.explode(F.array(F.struct(F.col("model").alias("m"), F.lit(False).alias("all")),
                          F.struct(F.lit("*").alias("m"), F.lit(True).alias("all")))).alias("g"),
        "request_count", is_err.alias("err"),
    )
    agg = both.groupBy(F.col("g.m").alias("model"), F.col("g.all").alias("_all")).agg(
        F.sum("request_count").alias("requests"),
        F.sum(F.when(F.col("err"), F.col("request_count")).otherwise(0)).alias("errors"),
    )
    rate = F.when(F.col("requests") > 0, round_half_away(100.0 * F.col("errors") / F.col("requests"), 1))
    return agg.select("model", "requests", "errors", rate.alias("error_rate_pct"))


# --- conversations ------------------------------------------------------------------------------

def _conversation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "log_records").where(F.col("scope_name") == spans_source.LLM_SCOPE)
    role, content = spans_source.message_fields("body")
    return logs.select(F.col("timestamp").alias("time"), "trace_id", "span_id", role.alias("role"),
                       content.alias("content"), "body")


def _newest(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(
        F.col("time").desc(), F.col("trace_id").asc(), F.col("span_id").asc(), F.col("content").asc()
    ).limit(k).select("time", "trace_id", "span_id", "role", "content")


def conversation_messages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` newest LLM conversation messages with role and decoded content."""
    return _newest(_conversation_rows(spark, data_dir), k)


def conversation_search(spark: SparkSession, data_dir: str, term: str = "lantern", k: int = 20) -> DataFrame:
    """Messages whose raw body holds ``term`` as a whole word, newest first."""
    if not term:
        raise ValueError("search term must not be empty")
    rows = _conversation_rows(spark, data_dir).where(contains_word(F.col("body"), term))
    return _newest(rows, k)


def costliest_prompts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` user prompts with the most input tokens, joined from log records to their LLM spans."""
    llm = llm_spans(spark, data_dir).select("trace_id", "span_id", "model", "input_tokens", "output_tokens")
    logs = read_table(spark, data_dir, "log_records").where(F.col("scope_name") == spans_source.LLM_SCOPE)
    prompts = logs.where(~spans_source.has_message_role("body")).select(
        "trace_id", "span_id",
        F.try_variant_get(F.try_parse_json("body"), "$.content", "string").alias("user_message"),
    )
    joined = llm.join(prompts, ["trace_id", "span_id"])
    return joined.orderBy(
        F.col("input_tokens").desc_nulls_last(), F.col("trace_id").asc(), F.col("span_id").asc(),
        F.col("user_message").asc(),
    ).limit(k).select("trace_id", "model", "input_tokens", "output_tokens", "user_message")


def llm_calls(spark: SparkSession, data_dir: str, input_price: float = INPUT_PRICE, output_price: float = OUTPUT_PRICE) -> DataFrame:
    """Every LLM call with its messages in order, model, tokens, cost, duration and outcome; copies count once."""
    records = read_table(spark, data_dir, "log_records").where(F.col("scope_name") == spans_source.LLM_SCOPE)
    columns = [c for c in records.columns if c != "log_attributes"]
    records = records.select(*columns, F.array_sort(F.map_entries("log_attributes")).alias("attributes")).distinct()

    def message(record):
        role, content = spans_source.message_fields(record["body"])
        return F.struct(role.alias("role"), content.alias("content"))

    in_order = F.array_sort(F.collect_list(F.struct("timestamp", "body")))
    messages = records.where(F.col("span_id").isNotNull()).groupBy("trace_id", "span_id").agg(in_order.alias("records")).select(
        "trace_id", "span_id", F.transform("records", message).alias("messages"))
    calls = llm_spans(spark, data_dir).dropDuplicates(["trace_id", "span_id"]).select(
        "trace_id", "span_id", F.col("timestamp").alias("started_at"), "service_name", "model",
        F.col("span_status_code").alias("status"),
        spans_source.attr("gen_ai.response.finish_reasons").alias("finish_reasons"),
        (F.col("duration_nano") / 1e6).alias("duration_ms"), "input_tokens", "output_tokens")
    tokens_in, tokens_out = (F.coalesce(F.col(c), F.lit(0)) for c in ("input_tokens", "output_tokens"))
    joined = calls.withColumn("cost_usd", (tokens_in * input_price + tokens_out * output_price) / 1e6).join(
        messages, ["trace_id", "span_id"], "left")
    empty = F.array().cast(messages.schema["messages"].dataType)
    return joined.withColumn("messages", F.coalesce("messages", empty))


# The same reports as DuckDB SQL, used to check them; tables are registered as views by name.
LLM_MODEL_USAGE_SQL = """
WITH llm AS (
  SELECT span_attributes['gen_ai.request.model'] AS model,
         TRY_CAST(span_attributes['gen_ai.usage.input_tokens'] AS BIGINT) AS input_tokens,
         TRY_CAST(span_attributes['gen_ai.usage.output_tokens'] AS BIGINT) AS output_tokens
  FROM trace_spans WHERE map_contains(span_attributes, 'gen_ai.system'))
SELECT model, count(*) AS requests, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens,
       round(avg(input_tokens), 0) AS avg_input, round(avg(output_tokens), 0) AS avg_output,
       round(coalesce(sum(output_tokens), 0) / greatest(coalesce(sum(input_tokens), 0), 1), 2) AS output_input_ratio
FROM llm GROUP BY 1
"""

LLM_TOKENS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', timestamp) AS minute,
       CAST(sum(TRY_CAST(span_attributes['gen_ai.usage.input_tokens'] AS BIGINT)) AS BIGINT) AS input_tokens,
       CAST(sum(TRY_CAST(span_attributes['gen_ai.usage.output_tokens'] AS BIGINT)) AS BIGINT) AS output_tokens
FROM trace_spans WHERE map_contains(span_attributes, 'gen_ai.system') GROUP BY 1
"""

RECENT_LLM_SPANS_SQL = """
SELECT timestamp AS time, trace_id, span_id, span_attributes['gen_ai.request.model'] AS model, span_name,
       span_status_code AS status, round(duration_nano / 1e6, 0) AS duration_ms,
       TRY_CAST(span_attributes['gen_ai.usage.input_tokens'] AS BIGINT) AS input_tokens,
       TRY_CAST(span_attributes['gen_ai.usage.output_tokens'] AS BIGINT) AS output_tokens
FROM trace_spans WHERE map_contains(span_attributes, 'gen_ai.system')
ORDER BY timestamp DESC, span_id LIMIT 50
"""

LLM_AVG_LATENCY_PER_MINUTE_SQL = """
SELECT date_trunc('minute', timestamp) AS minute, span_attributes['gen_ai.request.model'] AS model,
       avg(duration_nano) / 1e6 AS avg_ms
FROM trace_spans WHERE map_contains(span_attributes, 'gen_ai.system') GROUP BY 1, 2
"""

LLM_TOTALS_SQL = """
WITH llm AS (
  SELECT timestamp, TRY_CAST(span_attributes['gen_ai.usage.input_tokens'] AS BIGINT) AS i,
         TRY_CAST(span_attributes['gen_ai.usage.output_tokens'] AS BIGINT) AS o
  FROM trace_spans WHERE map_contains(span_attributes, 'gen_ai.system'))
SELECT count(*) AS calls, CAST(sum(i + o) AS BIGINT) AS total_tokens,
       round((coalesce(sum(i), 0) * 0.15 + coalesce(sum(o), 0) * 0.60) / 1e6, 4) AS cost_usd,
       round(sum(i + o) / greatest(coalesce(epoch(max(timestamp))::BIGINT - epoch(min(timestamp))::BIGINT, 0), 1), 1)
         AS tokens_per_second
FROM llm
"""

FINISH_REASON_COUNTS_SQL = """
SELECT TRY_CAST(span_attributes['gen_ai.response.finish_reasons'] AS JSON)::VARCHAR AS finish_reason, count(*) AS count
FROM trace_spans WHERE map_contains(span_attributes, 'gen_ai.system') GROUP BY 1
"""
