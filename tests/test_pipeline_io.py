"""Generic pipeline steps and readers/writers, on rows built here (made up for the tests)."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from signalfold.sources import io, pipeline


def test_pipeline_chain(spark):
    lines = [
        ('10.0.0.1 - - [24/Jun/2025:23:23:35 -0700] "GET /query/a-b HTTP/1.1" 200 183 "-" "Mozilla/5.0 (X11; Linux) Y"',),
        ("not a log line",),
        ('10.0.0.2 - - [24/Jun/2025:23:23:35 -0700] "GET /q HTTP/1.1" 99999 183 "-" "a (b; c"',),
    ]
    df = spark.createDataFrame(lines, "message string")
    steps = [
        pipeline.dissect_field("message", ['%{client} - - [%{time}] "%{method} %{uri} %{protocol}" %{status} %{size} "%{referer}" "%{agent}"']),
        pipeline.parse_time(["time"], ["%d/%b/%Y:%H:%M:%S %z"]),
        pipeline.extract_named_groups("uri", [r"(?P<endpoint>/[a-zA-Z]+)/?(?P<trace_id>.*)"]),
        pipeline.typed_projection([
            pipeline.Field("client"), pipeline.Field("method", role="tag"), pipeline.Field("uri_endpoint", "endpoint"),
            pipeline.Field("uri_trace_id", "trace_id"), pipeline.Field("status", type="uint16"),
            pipeline.Field("size", type="float64"), pipeline.Field("time", "access_time", "timestamp", "timestamp"),
        ]),
    ]
    accepted, rejected = pipeline.run_pipeline(df, steps)
    rows = accepted.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["client"], r["endpoint"], r["trace_id"], r["status"], r["size"]) == ("10.0.0.1", "/query", "a-b", 200, 183.0)
    assert r["access_time"] == datetime(2025, 6, 25, 6, 23, 35)
    assert accepted.schema["method"].metadata == {"role": "tag"}
    reasons = sorted(x["reject_reason"] for x in rejected.collect())
    assert reasons == ["message: no dissect pattern matched", "status: not a uint16"]


def test_first_dissect_pattern_wins(spark):
    df = spark.createDataFrame([("a b c",), ("a-b",)], "m string")
    step = pipeline.dissect_field("m", ["%{x} %{y} %{z}", "%{x}-%{y}"])
    got = sorted((tuple(r) for r in step(df).select("x", "y", "z").collect()), key=str)
    assert got == [("a", "b", "c"), ("a", "b", None)]


def test_time_patterns():
    assert pipeline.spark_time_pattern("%Y-%m-%dT%H:%M:%S%.3fZ") == "yyyy-MM-dd'T'HH:mm:ss.SSSX"
    assert pipeline.spark_time_pattern("%Y-%m-%d %H:%M:%S%.6f") == "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def test_parse_time_formats(spark):
    df = spark.createDataFrame([("2026-03-02T10:00:01.250Z",), ("2026-03-02 10:00:01",), ("2026-03-02 10:00:01.5",)], "t string")
    step = pipeline.parse_time(["t"], ["%Y-%m-%dT%H:%M:%S%.3fZ", "%Y-%m-%d %H:%M:%S%.6f"])
    got = [r["t"] for r in step(df).collect()]
    assert got == [datetime(2026, 3, 2, 10, 0, 1, 250000), datetime(2026, 3, 2, 10, 0, 1), datetime(2026, 3, 2, 10, 0, 1, 500000)]


def test_from_epoch(spark):
    df = spark.createDataFrame([(1750832615123,)], "ts long")
    assert pipeline.from_epoch("ts", "millisecond")(df).first()["ts"] == datetime(2025, 6, 25, 6, 23, 35, 123000)
    df = spark.createDataFrame([(datetime(2025, 6, 25, 6, 23, 35, 123456),)], "ts timestamp")
    assert pipeline.from_epoch("ts", "millisecond")(df).first()["ts"] == datetime(2025, 6, 25, 6, 23, 35, 123000)


def test_write_append_and_upsert(spark, tmp_path):
    rows = [("a", datetime(2026, 3, 2, 1), 1, 10.0), ("a", datetime(2026, 3, 2, 1), 2, 11.0), (None, datetime(2026, 3, 3), 1, 5.0)]
    df = spark.createDataFrame(rows, "tag string, ts timestamp, seq int, v double")
    path = str(tmp_path / "t")
    io.write_append(df, path, "ts", ["tag"])
    io.write_append(df, path, "ts", ["tag"])
    back = spark.read.parquet(path)
    assert back.count() == 6 and {d for d in os.listdir(path) if d.startswith("day=")} == {"day=2026-03-02", "day=2026-03-03"}
    up = {(r["tag"], r["ts"]): r["v"] for r in io.upsert_by_key(back.drop("day"), ["tag", "ts"], "seq").collect()}
    assert up == {("a", datetime(2026, 3, 2, 1)): 11.0, (None, datetime(2026, 3, 3)): 5.0}


def test_evolve_and_bulk(spark, tmp_path):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "n")], "x int, y string")
    assert sorted(tuple(r) for r in io.evolve_schema(a, b).collect()) == [(1, None), (2, "n")]
    body = tmp_path / "bulk.ndjson"
    body.write_text('{"index": {"_index": "logs"}}\n'
                    '{"message": "1.2.3.4 - - [02/Mar/2026:01:14:22 -0700] \\"GET /a HTTP/1.1\\" 200 5 \\"-\\" \\"ua\\""}\n')
    accepted, rejected = io.ingest_bulk_documents(io.read_log_files(spark, str(body)))
    assert [r["request_line"] for r in accepted.collect()] == ["/a HTTP/1.1"] and rejected.count() == 0
