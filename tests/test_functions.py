"""Column expressions against hand-computed values."""


import pytest
from pyspark.sql import functions as F

from signalfold.functions.edge import js_byte_count, normalize_route, utf16_prefix
from signalfold.functions.geo import geohash
from signalfold.functions.text import contains_word, round_half_away
from signalfold.functions.time import bucket, from_epoch_ns


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("path,expected", [
    ("/api/users/42", "/api/users/:id"),
    ("/objects/550e8400-e29b-41d4-a716-446655440000", "/objects/:uuid"),
    ("/objects/550E8400-E29B-41D4-A716-446655440000", "/objects/:uuid"),
    ("/1234567890123456", "/:id"),
    ("/DEADBEEFdeadbeef", "/:hex"),
    ("/deadbeef", "/deadbeef"),
    ("/a//b/", "/a//b/"),
    ("", "/"),
    ("/a/b/c/d/e/f/g/h/i", "/a/b/c/d/e/f/g/h"),
    ("/caf%C3%A9/12", "/caf%C3%A9/:id"),
])
def test_normalize_route(spark, path, expected):
    assert one(spark, normalize_route, path) == expected


@pytest.mark.parametrize("raw,expected", [
    (None, 0), ("-5", 0), ("abc", 0), ("12.9", 12), ("NaN", 0), ("Infinity", 0), ("-Infinity", 0),
    (" 42", 42), ("1e3", 1000), ("0x10", 16), ("12d", 0), ("", 0), ("  ", 0), ("0o17", 15), ("0b101", 5),
    ("4841", 4841), ("+7", 7), (".5", 0),
])
def test_js_byte_count(spark, raw, expected):
    assert one(spark, js_byte_count, raw) == expected


def test_utf16_prefix_counts_code_units(spark):
    assert one(spark, lambda c: utf16_prefix(c, 3), "abcdef") == "abc"
    assert one(spark, lambda c: utf16_prefix(c, 4), "ab\U0001F600cd") == "ab\U0001F600"
    # a cut inside a surrogate pair keeps the whole character out
    assert one(spark, lambda c: utf16_prefix(c, 3), "ab\U0001F600cd") == "ab"
    assert one(spark, lambda c: utf16_prefix(c, 128), "short") == "short"
    assert one(spark, lambda c: utf16_prefix(c, 3), None) is None


def test_contains_word(spark):
    df = spark.createDataFrame([("trace a-b-c end",), ("xa-b-c",), ("a-b-cd",), ("A-B-C",), ("a-b-c",)], "t string")
    got = [r["t"] for r in df.where(contains_word(F.col("t"), "a-b-c")).collect()]
    assert sorted(got) == ["a-b-c", "trace a-b-c end"]


def test_round_half_away(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1.15,)], "v double")
    got = [r[0] for r in df.select(round_half_away("v", 1)).collect()]
    assert got == [2.5, -2.5, 0.1, 1.2]
    assert spark.range(1).select(round_half_away(F.lit(2.5), 0)).first()[0] == 3.0


def test_bucket_and_ns(spark):
    df = spark.createDataFrame([(1772883936846123456,)], "ns long")
    row = df.select(from_epoch_ns("ns").alias("ts")).select("ts", bucket("ts", 60).alias("m"), bucket("ts", 30).alias("h")).first()
    assert row["ts"].microsecond == 846123
    assert row["m"].second == 0 and row["m"].minute == row["ts"].minute
    assert row["h"].second in (0, 30)


@pytest.mark.parametrize("lat,lon,expected", [
    (57.64911, 10.40744, "u4pruyd"),
    (42.6, -5.6, "ezs42"),
    (-25.382708, -49.265506, "6gkzwgj"),
])
def test_geohash(spark, lat, lon, expected):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(geohash("lat", "lon", len(expected))).first()[0] == expected


def test_geohash_null_and_nan(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0)], "lat double, lon double")
    assert [r[0] for r in df.select(geohash("lat", "lon", 7)).collect()] == [None, None]


def test_compact_json_keeps_order(spark):
    from signalfold.sources.spans import compact_json

    df = spark.createDataFrame([('[{"name": "e", "attributes": {"b": "x y", "a": "q\\" z"}}]',), ('[ "stop" , "len" ]',),
                                ("not json",), (None,)], "j string")
    got = [r[0] for r in df.select(compact_json("j")).collect()]
    assert got == ['[{"name":"e","attributes":{"b":"x y","a":"q\\" z"}}]', '["stop","len"]', None, None]
