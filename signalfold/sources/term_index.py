"""Logs stored with an index of their words, so that a search opens only the files that can match.

A *term* is a longest run of letters and decimal digits, exactly as written. For every term and file the index holds how many rows have it and from when to
when. It is split by the terms' hashes and sorted by term, so looking one up reads a few row groups however large the index is. Each batch of
logs gets files and index entries of its own; earlier ones stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.sources.tables import within

#: Folders that the index is split into by the hash of the term.
TERM_BUCKETS = 16
ROWS_PER_FILE = 1_000_000


def terms(text: str | Column) -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(F.array_remove(F.split(text, r"[^\p{L}\p{Nd}]+"), ""))


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def store_logs(rows: DataFrame, root: str, batch: int, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store a batch of logs (``source, time, text`` and any other columns) below ``root`` and index it; the same batch again replaces itself."""
    spark = rows.sparkSession
    dated = rows.select("*", F.lit(batch).alias("batch"), F.to_date("time").alias("day"))
    (dated.repartitionByRange("source", "day", "time").sortWithinPartitions("source", "day", "time")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_file)
     .partitionBy("batch", "source", "day").parquet(f"{root}/logs"))
    stored = spark.read.parquet(f"{root}/logs").where(F.col("batch") == batch)
    file = F.substring_index("_metadata.file_path", "/logs/", -1)
    found = stored.select("source", "day", file.alias("file"), "time", F.explode(terms("text")).alias("term"))
    entries = found.groupBy("source", "day", "file", "term").agg(
        F.count(F.lit(1)).alias("records"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    entries = entries.select("*", F.lit(batch).alias("batch"), _bucket(F.col("term")).alias("bucket"))
    (entries.repartitionByRange("bucket", "term").sortWithinPartitions("bucket", "term")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket").parquet(f"{root}/terms"))


def read_terms(spark: SparkSession, root: str) -> DataFrame:
    """The index: one row per term and file."""
    return spark.read.parquet(f"{root}/terms")


def find_logs(spark: SparkSession, root: str, wanted: Iterable[str], start=None, end=None) -> DataFrame:
    """All stored rows whose text holds every one of the ``wanted`` terms, optionally from ``start`` to ``end``.

    The index names the files that have all of them (their names are all that reaches the driver), and no other file is opened.
    """
    wanted, index = sorted(set(wanted)), read_terms(spark, root)
    if not wanted:
        raise ValueError("name at least one term")
    if start is not None:
        index = index.where(F.col("last_seen") >= F.lit(start))
    if end is not None:
        index = index.where(F.col("first_seen") <= F.lit(end))
    any_wanted = F.col("term").isin(wanted) & F.col("bucket").isin([_bucket(F.lit(term)) for term in wanted])
    files = index.where(any_wanted).groupBy("file").agg(F.count_distinct("term").alias("n")).where(F.col("n") == len(wanted)).collect()
    logs = spark.read.parquet(f"{root}/logs")
    if not files:
        return logs.where("false").drop("batch")
    matching = spark.read.schema(logs.schema).option("basePath", f"{root}/logs").parquet(*[f"{root}/logs/{r.file}" for r in files])
    for term in wanted:
        matching = matching.where(F.array_contains(terms("text"), term))
    return within(matching, "time", start, end).drop("batch")
