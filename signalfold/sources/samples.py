"""Metric samples → the keyed ``samples`` table.

A series is a metric name plus its label map (key order irrelevant), identified by
``series_id = metric{k="v",…}`` with labels sorted by key. The keyed table holds one value per
series and timestamp; the latest write (``received_at``) wins, ties go to the largest value with
NaN counting as largest, so rerunning over the same or a repeated input gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_COLUMNS = ["series_id", "metric", "labels", "ts", "value"]


def series_id(metric, labels) -> Column:
    """``metric{k="v",…}`` with labels sorted by key: the identity of a series."""
    m = F.col(metric) if isinstance(metric, str) else metric
    lab = F.col(labels) if isinstance(labels, str) else labels
    entries = F.array_sort(F.map_entries(F.coalesce(lab, F.create_map().cast("map<string,string>"))))
    text = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.concat(m, F.lit("{"), F.array_join(text, ","), F.lit("}"))


def label(labels, name: str, missing: str | None = "") -> Column:
    """A label's value; ``missing`` when the series has no such label."""
    lab = F.col(labels) if isinstance(labels, str) else labels
    value = F.try_element_at(lab, F.lit(name))
    return value if missing is None else F.coalesce(value, F.lit(missing))


def keyed_rows(points: DataFrame) -> DataFrame:
    """Raw points in the stored table's shape: series id, metric, labels, time, value, write time."""
    return points.select(series_id("metric", "labels").alias("series_id"), "metric", "labels", "ts", "value", "received_at")


def latest_write(rows: DataFrame) -> DataFrame:
    """One row per (series_id, ts) of table-shaped rows: the latest write wins, then the largest value.

    ``max_by`` is combinable, so repeated writes of a hot series shrink on the map side.
    """
    out = rows.groupBy("series_id", "ts").agg(
        F.max_by(F.struct("value", "metric", "labels", "received_at"), F.struct("received_at", "value")).alias("_w")
    )
    return out.select("series_id", "_w.metric", "_w.labels", "ts", "_w.value", "_w.received_at")


def upsert_points(points: DataFrame) -> DataFrame:
    """The keyed samples: one row per (series_id, ts), the latest write winning."""
    return latest_write(keyed_rows(points)).drop("received_at")


def write_samples(samples: DataFrame, path: str) -> None:
    """Write keyed samples partitioned by day, replacing only the days present in ``samples``.

    ``samples`` must already hold the merged rows of every day it touches (the union of stored and
    new rows passed through :func:`upsert_points`); dynamic partition overwrite leaves other days as
    they are, which makes a rerun idempotent.
    """
    (
        samples.withColumn("day", F.to_date("ts"))
        .repartitionByRange("day", "series_id", "ts")
        .sortWithinPartitions("series_id", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
