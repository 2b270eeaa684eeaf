"""Reading the raw tables.

Every raw table is one Parquet dataset named ``<name>.parquet`` inside a data folder. Jobs take
the folder as an argument, so the same code runs on a laptop sample and on the cluster copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where the raw table ``name`` lives inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` from ``data_dir``; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_schema(spark: SparkSession, data_dir: str, name: str):
    """The schema of a raw table."""
    return read_table(spark, data_dir, name).schema


def within(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= ts <= end`` (either bound optional).

    When the table is partitioned by ``day`` the matching day bounds are added too, so whole day
    folders outside the range are never listed or read.
    """
    from pyspark.sql import functions as F

    day = "day" in df.columns
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start))
        if day:
            df = df.where(F.col("day") >= F.to_date(F.lit(start)))
    if end is not None:
        df = df.where(F.col(ts) <= F.lit(end))
        if day:
            df = df.where(F.col("day") <= F.to_date(F.lit(end)))
    return df


def trailing(df: DataFrame, ts: str, seconds: float, now) -> DataFrame:
    """Rows in the trailing window before ``now``: ``now - seconds < ts <= now``."""
    from datetime import timedelta

    from pyspark.sql import functions as F

    return df.where((F.col(ts) > F.lit(now - timedelta(seconds=seconds))) & (F.col(ts) <= F.lit(now)))
