"""Keyboard activity: recorded key hits, most frequent keys and combos, hits per hour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.operators.chords import key_hits
from signalfold.sources.tables import read_table

DEFAULT_ZONE = "America/Denver"
DEFAULT_DAY = date(2026, 3, 4)


def key_chords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded key hits: each non-modifier press with the held modifiers, sorted, joined by ``+``."""
    return key_hits(read_table(spark, data_dir, "key_events"))


KEY_HITS_LIFETIME = "3 months"


def store_key_hits(spark: SparkSession, data_dir: str, path: str, table: str = "key_hits") -> None:
    """Append the recorded hits to the day-partitioned ``key_hits`` table and declare its lifetime."""
    from signalfold.sources.io import declare_table, write_append

    write_append(key_chords(spark, data_dir), path, "ts", ["device_id"])
    declare_table(spark, table, path, KEY_HITS_LIFETIME)


def key_frequency(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Total hits, the ``k`` most frequent single keys and the ``k`` most frequent combos.

    A hit containing ``+`` is a combo (so the plain ``'+'`` key counts as one). The per-kind top-k
    runs on the grouped counts, one row per distinct hit.
    """
    hits = key_chords(spark, data_dir).select(
        "hits", F.when(F.col("hits").contains("+"), F.lit("combo")).otherwise(F.lit("key")).alias("kind")
    )
    counts = hits.groupBy("kind", "hits").agg(F.count(F.lit(1)).alias("times"))
    total = counts.agg(F.sum("times").cast("long").alias("times")).select(
        F.lit("total").alias("kind"), F.lit(None).cast("string").alias("hits"), F.coalesce("times", F.lit(0)).alias("times")
    )
    tops = [
        counts.where(F.col("kind") == kind).orderBy(F.col("times").desc(), F.col("hits").asc()).limit(k)
        for kind in ("key", "combo")
    ]
    return total.unionByName(tops[0].select("kind", "hits", "times")).unionByName(tops[1].select("kind", "hits", "times"))


def key_hits_per_hour(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, day: date = DEFAULT_DAY) -> DataFrame:
    """Hits per UTC hour, and per local hour of one local day (hour start as a UTC instant)."""
    hits = key_chords(spark, data_dir).select("ts")
    utc = hits.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("times")).select(
        F.lit("utc").alias("kind"), "hour", "times"
    )
    local_ts = F.from_utc_timestamp("ts", zone)
    local = hits.where(F.to_date(local_ts) == F.lit(day)).groupBy(
        F.to_utc_timestamp(F.date_trunc("hour", local_ts), zone).alias("hour")
    ).agg(F.count(F.lit(1)).alias("times")).select(F.lit("local").alias("kind"), "hour", "times")
    return utc.unionByName(local)
