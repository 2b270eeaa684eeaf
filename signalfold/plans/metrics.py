"""Metric reports over the keyed samples table: selectors, instant values, rates, histograms,
range aggregation with gap filling, and the proxy, client and endpoint panels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.functions.time import minute
from signalfold.operators import histogram, timeseries
from signalfold.session import run_folder
from signalfold.sources import downsample
from signalfold.sources import samples as samples_source
from signalfold.sources.io import table_exists, upsert_days
from signalfold.sources.tables import read_table, within


def upsert_metric_points(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The keyed samples table: one value per series and timestamp, the latest write winning.

    With ``table`` the samples are merged into that day-partitioned table (only touched days are
    rewritten, a rerun changes nothing) and the stored table is returned.
    """
    points = read_table(spark, data_dir, "metric_points")
    if table is None:
        return samples_source.upsert_points(points)
    upsert_days(spark, samples_source.keyed_rows(points), table, samples_source.latest_write, "ts",
                run_folder(spark, "samples_staging"))
    stored = spark.read.parquet(table) if table_exists(spark, table) else samples_source.upsert_points(points)  # no samples, no table
    return stored.select(*samples_source.SAMPLE_COLUMNS)


def _arrivals(points: DataFrame, batches: int) -> list[DataFrame]:
    """The points in ``batches`` spans of their arrival time; those without one come first."""
    arrived = F.unix_micros("received_at")
    first, last = points.agg(F.min(arrived), F.max(arrived)).first()
    if first is None:
        return [points]
    step = (last - first) // batches + 1
    number = F.coalesce(F.floor((arrived - first) / F.lit(step)), F.lit(0))
    return [points.where(number == i) for i in range(batches)]


def write_keyed_samples(spark: SparkSession, data_dir: str, table: str | None = None, batches: int = 2) -> DataFrame:
    """Land the samples in ``batches`` spans of their arrival time, each written twice, and return the stored table.

    A batch rewrites only the days it holds samples of, and writing it again changes nothing. Without ``table`` the
    samples go to a fresh folder below ``spark.checkpoint.dir``.
    """
    table = table or run_folder(spark, "keyed_samples")
    points = read_table(spark, data_dir, "metric_points")
    for batch in _arrivals(points, batches) * 2:
        upsert_days(spark, samples_source.keyed_rows(batch), table, samples_source.latest_write, "ts", run_folder(spark, "samples_staging"))
    if not table_exists(spark, table):
        return samples_source.keyed_rows(points).withColumn("day", F.to_date("ts"))
    return spark.read.parquet(table).select("series_id", "metric", "labels", "ts", "value", "received_at", "day")


def downsampled_series(spark: SparkSession, data_dir: str, width_s: int = 3600, root: str | None = None, batches: int = 2) -> DataFrame:
    """Extremes, means and counter growth of every series in hourly windows, which outlive the raw samples.

    Samples land in ``batches`` spans of their arrival time. After each, the windows of the days that it touched are summed up again from the stored
    samples; other days keep their files. With the same ``root`` a later run goes on from there.
    """
    root = root or run_folder(spark, "downsampled")
    for batch in _arrivals(read_table(spark, data_dir, "metric_points"), batches):
        downsample.add_samples(spark, batch, root, width_s)
    return downsample.read_windows(spark, root)


def _metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    # The metric filter runs before the upsert shuffle and reaches the Parquet scan.
    points = read_table(spark, data_dir, "metric_points").where(F.col("metric") == metric)
    return samples_source.upsert_points(points)


def _metric_range(spark: SparkSession, data_dir: str, metrics: list[str]):
    """Default evaluation range of some metrics: read from the raw points (the keyed table holds the
    same timestamps), one pruned scan with no shuffle."""
    points = read_table(spark, data_dir, "metric_points").where(F.col("metric").isin(*metrics))
    return timeseries.default_range(points)


def _metrics(spark: SparkSession, data_dir: str, metrics: list[str]) -> DataFrame:
    points = read_table(spark, data_dir, "metric_points").where(F.col("metric").isin(*metrics))
    return samples_source.upsert_points(points)


def select_series(spark: SparkSession, data_dir: str, metric: str = "nginx_up",
                  matchers: dict[str, str] | None = None) -> DataFrame:
    """Rows of one metric whose labels fully match every regular expression (missing label = '')."""
    matchers = {"instance": "proxy-.*"} if matchers is None else matchers
    df = _metric(spark, data_dir, metric)
    for name, regex in matchers.items():
        df = df.where(samples_source.label("labels", name).rlike(f"^(?:{regex})\\z"))
    return df.select(*samples_source.SAMPLE_COLUMNS)


# Default relabel rules: drop development jobs and server errors; prefix every metric name.
DEFAULT_DROP_RULES = [("job", "dev.*"), ("status_code", "5..")]
DEFAULT_RENAME = ("(.*)", "otel_$1")


def relabel_samples(spark: SparkSession, data_dir: str, drop_rules=None, rename=None) -> DataFrame:
    """Keyed samples without the series a drop rule matches, with metric names rewritten."""
    drop_rules = DEFAULT_DROP_RULES if drop_rules is None else drop_rules
    pattern, replacement = DEFAULT_RENAME if rename is None else rename
    df = upsert_metric_points(spark, data_dir)
    for name, regex in drop_rules:
        df = df.where(~samples_source.label("labels", name).rlike(f"^(?:{regex})\\z"))
    renamed = F.regexp_replace(F.col("metric"), f"^(?:{pattern})\\z", replacement)
    out = df.withColumn("metric", renamed)
    return out.select(samples_source.series_id("metric", "labels").alias("series_id"), "metric", "labels", "ts", "value")


def label_values(spark: SparkSession, data_dir: str, label: str = "instance", metric: str = "nginx_up") -> DataFrame:
    """Distinct values of a label for a metric (or all metric names for ``__name__``)."""
    df = upsert_metric_points(spark, data_dir) if not metric else _metric(spark, data_dir, metric)
    if label == "__name__":
        return df.select(F.col("metric").alias("value")).distinct()
    values = samples_source.label("labels", label, missing=None)
    return df.select(values.alias("value")).where(F.col("value").isNotNull()).distinct()


def instant_values(spark: SparkSession, data_dir: str, metric: str = "nginx_up", start=None, end=None,
                   step_s: float = 60, lookback_s: float = 300) -> DataFrame:
    """The newest value of each series of ``metric`` at every step, within the look-back."""
    if start is None or end is None:
        lo, hi = _metric_range(spark, data_dir, [metric])
        start, end = start or lo, end or hi
    return timeseries.instant_values(_metric(spark, data_dir, metric), start, end, step_s, lookback_s)


def counter_rate(spark: SparkSession, data_dir: str, metric: str = "nginx_http_requests_total", window_s: float = 120,
                 start=None, end=None, step_s: float = 60) -> DataFrame:
    """Per-second growth of each counter series over a sliding window at every step."""
    if start is None or end is None:
        lo, hi = _metric_range(spark, data_dir, [metric])
        start, end = start or lo, end or hi
    return timeseries.counter_rate(_metric(spark, data_dir, metric), window_s, start, end, step_s)


def counter_irate(spark: SparkSession, data_dir: str, metric: str = "nginx_http_requests_total", window_s: float = 300,
                  start=None, end=None, step_s: float = 60) -> DataFrame:
    """Instant per-second rate of each counter series from its last two samples at every step."""
    if start is None or end is None:
        lo, hi = _metric_range(spark, data_dir, [metric])
        start, end = start or lo, end or hi
    return timeseries.counter_irate(_metric(spark, data_dir, metric), window_s, start, end, step_s)


def sum_rate_by_labels(spark: SparkSession, data_dir: str, metric: str = "gen_ai_client_operation_duration_seconds_count",
                       by=("gen_ai_request_model",), fn: str = "sum", window_s: float = 120) -> DataFrame:
    """Counter rates summed (or averaged) across series by chosen labels at every step."""
    start, end = _metric_range(spark, data_dir, [metric])
    rates = timeseries.counter_rate(_metric(spark, data_dir, metric), window_s, start, end)
    return timeseries.aggregate_by(rates, "rate", list(by), fn)


def _bucket_rates(spark: SparkSession, data_dir: str, name: str, window_s: float = 120) -> DataFrame:
    start, end = _metric_range(spark, data_dir, [f"{name}_bucket"])
    return timeseries.counter_rate(_metric(spark, data_dir, f"{name}_bucket"), window_s, start, end)


def histogram_quantile(spark: SparkSession, data_dir: str, name: str = "gen_ai_client_token_usage",
                       q: float = 0.5, group_by=("gen_ai_token_type",), window_s: float = 120) -> DataFrame:
    """Quantiles from cumulative histogram bucket rates per step and grouping labels."""
    qs = [q] if isinstance(q, (int, float)) else list(q)
    return histogram.histogram_quantile(_bucket_rates(spark, data_dir, name, window_s), qs, list(group_by))


def histogram_heatmap(spark: SparkSession, data_dir: str, name: str = "gen_ai_client_operation_duration_seconds",
                      window_s: float = 120) -> DataFrame:
    """Per-step bucket rates, de-accumulated so each bucket holds its own share."""
    return histogram.histogram_heatmap(_bucket_rates(spark, data_dir, name, window_s))


def range_max_fill_prev(spark: SparkSession, data_dir: str, metric: str = "http_server_active_requests",
                        range_s: float = 30, align_s: float = 30) -> DataFrame:
    """Max of a gauge per aligned slot, carrying the last value into empty slots."""
    return timeseries.range_max_fill_prev(_metric(spark, data_dir, metric), range_s, align_s)


def range_spread_fill_null(spark: SparkSession, data_dir: str, metric: str = "http_server_response_count_total",
                           by=("status_code",), range_s: float = 60, align_s: float = 30,
                           per_second: bool = False) -> DataFrame:
    """Max minus min of a counter per range slot and label group, empty slots null."""
    return timeseries.range_spread_fill_null(_metric(spark, data_dir, metric), list(by), range_s, align_s, per_second)


def period_min_max(spark: SparkSession, data_dir: str, period_s: float = 30) -> DataFrame:
    """Every sample plus per-series ``_min`` / ``_max`` series for each period."""
    return timeseries.period_min_max(upsert_metric_points(spark, data_dir), period_s)


def reduce_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per series: last and first non-null values, mean and sum over a range."""
    return timeseries.reduce_series(within(upsert_metric_points(spark, data_dir), "ts", start, end))


def top_endpoints_by_count(spark: SparkSession, data_dir: str, metric: str = "http_server_response_count_total",
                           start=None, end=None, k: int = 30) -> DataFrame:
    """The ``k`` endpoint, method and status combinations with the highest response counter."""
    df = within(_metric(spark, data_dir, metric), "ts", start, end)
    keys = [samples_source.label("labels", n, missing=None).alias(n) for n in ("http_target", "http_method", "status_code")]
    agg = df.groupBy(*keys).agg(timeseries.nan_max(F.col("value")).alias("total_count"))
    return agg.orderBy(
        F.col("total_count").desc_nulls_last(), F.col("http_target").asc_nulls_first(),
        F.col("http_method").asc_nulls_first(), F.col("status_code").asc_nulls_first(),
    ).limit(k)


# --- panels combining several metrics -------------------------------------------------------------

PROXY_METRICS = {
    "up": "nginx_up",
    "active": "nginx_connections_active",
    "accepted_rate": "nginx_connections_accepted",
    "handled_rate": "nginx_connections_handled",
    "requests_rate": "nginx_http_requests_total",
}


#: How old an instant value may be.
INSTANT_LOOK_BACK_S = 300


def proxy_health(spark: SparkSession, data_dir: str, instance: str = ".*", start=None, end=None,
                 step_s: float = 60, window_s: float = 300) -> DataFrame:
    """Per instance and step: up, active connections, and instant rates of the three counters.

    All five metrics go through one pass: the last two samples of each (series, step) give both the instant value and the instant rate.
    """
    names = list(PROXY_METRICS.values())
    if start is None or end is None:
        lo, hi = _metric_range(spark, data_dir, names)
        start, end = start or lo, end or hi
    cols = ["instance", "t", *PROXY_METRICS.keys()]
    if start is None:
        return spark.createDataFrame([], "instance string, t timestamp, up double, active double, accepted_rate double, "
                                         "handled_rate double, requests_rate double")
    allm = _metrics(spark, data_dir, names).where(samples_source.label("labels", "instance").rlike(f"^(?:{instance})\\z"))
    # the metric travels as one more label, beside those of its series
    named = allm.withColumn("labels", F.map_from_arrays(F.array(F.lit("metric"), F.lit("instance")), F.array("metric", samples_source.label("labels", "instance"))))
    seen = timeseries.last_samples(named, start, end, step_s, max(window_s, INSTANT_LOOK_BACK_S))

    def within_last(sample: str, seconds: float):
        return F.when(F.col(f"{sample}.us") > F.unix_micros("t") - F.lit(int(seconds * 1_000_000)), F.col(sample))

    metric = F.col("labels")["metric"]
    irate = timeseries.instant_rate(within_last("last", window_s), within_last("previous", window_s))
    value = F.when(metric.isin(PROXY_METRICS["up"], PROXY_METRICS["active"]), within_last("last", INSTANT_LOOK_BACK_S)["v"]).otherwise(irate)
    per = seen.select(F.col("labels")["instance"].alias("instance"), "t", metric.alias("metric"), value.alias("v"))
    out = per.groupBy("instance", "t").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("v"))).alias(c) for c, m in PROXY_METRICS.items()]
    )
    any_value = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in PROXY_METRICS])
    return out.where(any_value).select(*cols)


def client_performance(spark: SparkSession, data_dir: str, step_s: float = 60) -> DataFrame:
    """Per platform and step: mean FPS and memory across series, frame-time p50 and p95."""
    names = ["game_fps", "game_memory", "game_frame_time_bucket"]
    # the three passes below start from the same keyed-samples shuffle, which Spark runs once and reuses
    allm = _metrics(spark, data_dir, names)
    start, end = _metric_range(spark, data_dir, names)
    if start is None:
        return spark.createDataFrame(
            [], "platform string, t timestamp, avg_fps double, avg_memory_mb double, frame_p50_ms double, frame_p95_ms double"
        )
    platform = samples_source.label("labels", "platform")

    def gauge_mean(metric: str, name: str) -> DataFrame:
        inst = timeseries.instant_values(allm.where(F.col("metric") == metric), start, end, step_s, 300)
        inst = inst.where(~F.isnan("value"))
        return inst.groupBy(platform.alias("platform"), "t").agg(F.avg("value").alias(name))

    rates = timeseries.counter_rate(allm.where(F.col("metric") == "game_frame_time_bucket"), 120, start, end, step_s)
    q = histogram.histogram_quantile(rates, [0.5, 0.95], ["platform"])
    frames = q.groupBy(F.col("group_labels")["platform"].alias("platform"), "t").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("frame_p50_ms"),
        F.max(F.when(F.col("q") == 0.95, F.col("value"))).alias("frame_p95_ms"),
    )
    out = gauge_mean("game_fps", "avg_fps").join(gauge_mean("game_memory", "avg_memory_mb"), ["platform", "t"], "full_outer")
    out = out.join(frames, ["platform", "t"], "full_outer")
    return out.select("platform", "t", "avg_fps", "avg_memory_mb", "frame_p50_ms", "frame_p95_ms")


def requests_with_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log requests per minute beside the mean active proxy connections per minute."""
    from signalfold.plans.access import accepted_access_log

    req = accepted_access_log(spark, data_dir).groupBy(minute("access_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    gauge = _metric(spark, data_dir, "nginx_connections_active").where(~F.isnan("value"))
    conn = gauge.groupBy(minute("ts").alias("minute")).agg(F.avg("value").alias("avg_active"))
    return req.join(conn, "minute", "full_outer").select("minute", "requests", "avg_active")


def observations_to_histogram(spark: SparkSession, data_dir: str, step_s: float = 60) -> DataFrame:
    """Server span durations → cumulative request-duration histogram counters per span name and step."""
    spans = read_table(spark, data_dir, "trace_spans").where(F.col("span_kind") == "SPAN_KIND_SERVER")
    obs = spans.select("span_name", (F.col("duration_nano") / 1e9).alias("seconds"), "timestamp")
    return histogram.observations_to_histogram(obs, "span_name", "seconds", "timestamp", "http_request_duration_seconds",
                                               step_s=step_s)


# The same reports as DuckDB SQL, used to check them; tables are registered as views by name.
KEYED_SAMPLES_SQL = """
SELECT series_id, arg_max(metric, (received_at, value)) AS metric, arg_max(labels, (received_at, value)) AS labels, ts,
       arg_max(value, (received_at, value)) AS value
FROM (
  SELECT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)),
           lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series_id,
         metric, labels, ts, value, received_at
  FROM metric_points)
GROUP BY series_id, ts
"""

UPSERT_METRIC_POINTS_SQL = KEYED_SAMPLES_SQL

LABEL_VALUES_SQL = f"""
SELECT DISTINCT labels['instance'] AS value FROM ({KEYED_SAMPLES_SQL})
WHERE metric = 'nginx_up' AND labels['instance'] IS NOT NULL
"""

REDUCE_SERIES_SQL = f"""
WITH k AS (SELECT series_id, metric, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM ({KEYED_SAMPLES_SQL}))
SELECT series_id, any_value(metric) AS metric, arg_max(v, ts) FILTER (WHERE v IS NOT NULL) AS last_value,
       arg_min(v, ts) FILTER (WHERE v IS NOT NULL) AS first_value, avg(v) AS mean, sum(v) AS total
FROM k GROUP BY series_id
"""

TOP_ENDPOINTS_BY_COUNT_SQL = f"""
SELECT labels['http_target'] AS http_target, labels['http_method'] AS http_method, labels['status_code'] AS status_code,
       coalesce(max(value) FILTER (WHERE NOT isnan(value)), max(value)) AS total_count
FROM ({KEYED_SAMPLES_SQL}) WHERE metric = 'http_server_response_count_total'
GROUP BY 1, 2, 3 ORDER BY total_count DESC, http_target NULLS FIRST, http_method NULLS FIRST, status_code NULLS FIRST LIMIT 30
"""
