"""Exact distinct counts over any time range, from stored sets instead of the raw rows.

Every id gets a number when it first appears. A set is stored as bitmaps over these numbers, one for each window, group and block of
numbers. Sets merge by a bitwise or, so the distinct ids of a day, a week or several groups together come from their windows' sets. Ids that appear
together get neighbouring numbers, so a window's set takes few blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.functions.time import bucket
from signalfold.sources.io import table_exists
from signalfold.sources.tables import within


def _number_ids(ids: DataFrame, root: str, batch: int) -> DataFrame:
    """The numbers of ``ids``, after new ones were given theirs."""
    spark, path, last = ids.sparkSession, f"{root}/ids", 0
    new = ids.where("id IS NOT NULL").distinct()
    if table_exists(spark, path):
        earlier = spark.read.parquet(path).where(F.col("batch") < batch)
        last = earlier.agg(F.max("number")).first()[0] or 0
        new = new.join(earlier, "id", "left_anti")
    numbered = new.select("id", (F.monotonically_increasing_id() + F.lit(last + 1)).alias("number"))
    numbered.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    return spark.read.parquet(path).where(F.col("batch") <= batch).select("id", "number")


def add_ids(rows: DataFrame, root: str, batch: int, groups: Sequence[str] = (), width_s: float = 60) -> None:
    """Add a batch of ``rows`` (``time, id`` and the ``groups``) to the sets below ``root``; the same batch again replaces itself. Null ids don't count."""
    numbers = _number_ids(rows.select("id"), root, batch)
    windows = rows.select(*groups, bucket("time", width_s).alias("time_window"), "id").distinct().join(numbers, "id")
    sets = windows.groupBy(*groups, "time_window", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    sets.write.mode("overwrite").parquet(f"{root}/sets/batch={batch}")


def read_sets(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The stored sets of all windows that begin from ``start`` to ``end``."""
    return within(spark.read.parquet(f"{root}/sets"), "time_window", start, end).drop("batch")


def count_ids(sets: DataFrame, *by: str) -> DataFrame:
    """How many distinct ids (``ids``) the sets of each group hold together."""
    merged = sets.groupBy(*by, "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    return merged.groupBy(*by).agg(F.coalesce(F.sum(F.bitmap_count("bits")), F.lit(0)).alias("ids"))
