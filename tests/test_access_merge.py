"""The one-scan merged access table equals the union of the three presets it combines."""

import os

import pytest
from pyspark.sql import functions as F

from signalfold.plans import access


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_equals_union_of_presets(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    null = F.lit(None).cast("string")
    topic = access.ingest_topic_log(spark, folder).select(
        F.lit("topic").alias("source"), F.col("ip").alias("client"), "method", "path",
        F.col("status").cast("long").alias("status"), F.col("size").cast("long").alias("size"),
        F.col("datetime").alias("time"), "user_agent", null.alias("user"))
    common = access.ingest_common_log(spark, folder).select(
        F.lit("common").alias("source"), F.col("ip_address").alias("client"), F.col("http_method").alias("method"),
        F.col("request_path").alias("path"), F.col("status_code").cast("long").alias("status"),
        F.col("response_size").cast("long").alias("size"), F.col("request_time").alias("time"),
        null.alias("user_agent"), "user")
    rl = F.col("request_line")
    bulk = access.ingest_bulk_log(spark, folder).select(
        F.lit("bulk").alias("source"), F.col("ip_address").alias("client"), F.col("http_method").alias("method"),
        F.when(rl.contains(" "), F.regexp_extract(rl, "^(.*) [^ ]*\\z", 1)).otherwise(rl).alias("path"),
        F.col("status_code").cast("long").alias("status"), F.col("response_size").cast("long").alias("size"),
        F.col("timestamp").alias("time"), "user_agent", null.alias("user"))
    want = sorted(map(str, topic.unionByName(common).unionByName(bulk).collect()))
    got = sorted(map(str, access.merge_access_sources(spark, folder).collect()))
    assert got == want
