"""Parsers and reports on very long, repeated and odd values."""

import datetime

import pytest
from pyspark.sql import functions as F

from signalfold.functions.maps import map_of_last
from signalfold.operators.percentiles import exact_percentiles
from signalfold.sources import pushes, spans

LONG = "q" * 1_000_000


def test_long_json_is_compacted(spark):
    text = spark.createDataFrame([(f'{{"a" : "{LONG} \\" x", "b": 1}}',)], "t string").select(spans.compact_json("t")).first()[0]
    assert text == f'{{"a":"{LONG} \\" x","b":1}}'


def test_last_value_of_a_repeated_key_wins(spark):
    entries = F.expr("array(named_struct('key','a','value','1'), named_struct('key','b','value','2'), named_struct('key','a','value','3'))")
    assert spark.range(1).select(map_of_last(entries)).first()[0] == {"b": "2", "a": "3"}
    body = f'm{{a="1",a="2",job="x",exported_job="y",long="{LONG}"}} 5'
    scrape = spark.createDataFrame([(body, datetime.datetime(2026, 3, 2), "j", "i")], "body string, scraped_at timestamp, job string, instance string")
    labels = pushes.ingest_scrapes(scrape).first().labels
    assert labels.pop("long") == LONG and labels["a"] == "2" and labels["job"] == "j"


def test_percentiles_without_exchange_reuse(spark):
    values = [float(i * i % 1013) - 300 for i in range(5000)]
    table = spark.createDataFrame([("hot" if i % 10 else "cold", v) for i, v in enumerate(values)], "k string, v double")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = {r.k: r.p for r in exact_percentiles(table, ["k"], "v", {"p": 0.95}).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for k in ("hot", "cold"):
        own = sorted(v for i, v in enumerate(values) if (i % 10 > 0) == (k == "hot"))
        at = 0.95 * (len(own) - 1)
        low = int(at)
        assert found[k] == pytest.approx(own[low] + (at - low) * (own[min(low + 1, len(own) - 1)] - own[low]))
