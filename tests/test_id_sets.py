"""Distinct counts from stored sets against counting the rows themselves."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from signalfold.sources import id_sets


def test_unique_traces_of_any_range(spark, medium, tmp_path):
    spans = spark.read.parquet(os.path.join(medium, "trace_spans.parquet")).select(
        F.col("timestamp").alias("time"), F.col("trace_id").alias("id"), "service_name")
    spans, root, half = spans.union(spans.limit(1).withColumn("id", F.lit(None).cast("string"))), str(tmp_path), F.pmod(F.hash("time"), F.lit(2))
    for batch in (0, 1, 1):  # the last one is a retry
        id_sets.add_ids(spans.where(half == batch), root, batch, ["service_name"])
    start = datetime(2026, 3, 3, 7, 13)
    for length in (timedelta(minutes=1), timedelta(hours=9), timedelta(days=30)):
        inside = spans.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(start + length)))
        sets = id_sets.read_sets(spark, root, start, start + length - timedelta(minutes=1))
        assert id_sets.count_ids(sets).first()[0] == inside.select("id").where("id IS NOT NULL").distinct().count()
        got = {r.service_name: r.ids for r in id_sets.count_ids(sets, "service_name").collect()}
        assert got == {r[0]: r[1] for r in inside.groupBy("service_name").agg(F.count_distinct("id")).collect()}
