"""Metric series in wider windows, stored apart from the raw samples and kept current as samples arrive.

A stored window knows its own samples only. How a counter grew from one window to the next follows from the last and first values of neighbouring
windows when the table is read, so a late sample changes the row of its window and no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold.functions.time import bucket
from signalfold.session import run_folder
from signalfold.sources import samples as samples_source
from signalfold.sources.io import table_exists, upsert_days
from signalfold.streaming.sinks import overwrite_partitions

WINDOW_SCHEMA = (
    "series_id string, metric string, time_window timestamp, samples long, min_value double, max_value double, mean_value double, "
    "first_value double, last_value double, inner_increase double"
)


def _growth(value: Column, before: Column) -> Column:
    """What a counter added since the value before; after a reset, all of its new value."""
    return F.when(value < before, value).otherwise(value - before)


def windows(samples: DataFrame, width_s: int) -> DataFrame:
    """One row per series and window of ``samples`` (``series_id, metric, ts, value``); values that are no finite numbers don't count."""
    finite = samples.where(~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    points, value = F.col("points"), F.col("value")
    rows = finite.groupBy("series_id", bucket("ts", width_s).alias("time_window")).agg(
        F.first("metric").alias("metric"), F.count(value).alias("samples"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"), F.array_sort(F.collect_list(F.struct("ts", "value"))).alias("points"))
    steps = F.transform(F.sequence(F.lit(1), F.size(points)), lambda i: F.coalesce(_growth(F.get(points, i)["value"], F.get(points, i - 1)["value"]), F.lit(0.0)))
    return rows.select(
        "series_id", "metric", "time_window", "samples", "min_value", "max_value", "mean_value",
        F.get(points, F.lit(0))["value"].alias("first_value"), F.element_at(points, -1)["value"].alias("last_value"),
        F.aggregate(steps, F.lit(0.0), lambda total, step: total + step).alias("inner_increase"))


def add_samples(spark: SparkSession, points: DataFrame, root: str, width_s: int) -> None:
    """Merge raw points into the stored samples below ``root`` and sum up the days that they touch again; repeated points change nothing."""
    if 86_400 % width_s:
        raise ValueError("windows must divide a day evenly")
    rows, raw = samples_source.keyed_rows(points), f"{root}/samples"
    upsert_days(spark, rows, raw, samples_source.latest_write, "ts", run_folder(spark, "samples_staging"))
    days = [r.day for r in rows.select(F.to_date("ts").alias("day")).distinct().collect()]
    if days:
        touched = spark.read.parquet(raw).where(F.col("day").isin(days))
        overwrite_partitions(windows(touched, width_s).withColumn("day", F.to_date("time_window")), f"{root}/windows", ["day"])


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """All windows, with the counter's ``increase`` since the series' sample before the window: increases of adjoining windows add up."""
    stored = spark.read.schema(WINDOW_SCHEMA).parquet(f"{root}/windows") if table_exists(spark, f"{root}/windows") else spark.createDataFrame([], WINDOW_SCHEMA)
    before = F.lag("last_value").over(Window.partitionBy("series_id").orderBy("time_window"))
    increase = F.col("inner_increase") + F.coalesce(_growth(F.col("first_value"), before), F.lit(0.0))
    return stored.select(*[c for c in stored.columns if c not in ("inner_increase", "day")], increase.alias("increase"))
