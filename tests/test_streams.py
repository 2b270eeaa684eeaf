"""Streams: a stop and restart gives the same table as one run, and each rollup equals its batch form."""

import os

import pytest
from pyspark.sql import functions as F

from signalfold.plans import flows as flow_jobs
from signalfold.sources import logs
from signalfold.streaming import flows, ingest


def split_table(spark, src, folder, parts):
    """Copy a table into ``parts`` single Parquet files so a stream sees it arrive in pieces."""
    df = spark.read.parquet(src).withColumn("_part", F.abs(F.hash(F.monotonically_increasing_id())) % parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for p in range(parts):
        out = os.path.join(folder, f"written-{p}")
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        part_file = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        path = os.path.join(folder, f"piece-{p}.parquet")
        os.rename(os.path.join(out, part_file), path)
        paths.append(path)
    return paths


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_access_log_stream_restart(spark, medium, tmp_path):
    src = os.path.join(medium, "access_lines.parquet")
    pieces = split_table(spark, src, str(tmp_path / "pieces"), 3)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # first run sees two files, second run (same checkpoint) sees the third as well
    for p in pieces[:2]:
        os.rename(p, incoming / os.path.basename(p))
    ingest.ingest_access_log(spark, str(incoming), root, ckpt, max_files_per_trigger=1)
    os.rename(pieces[2], incoming / os.path.basename(pieces[2]))
    ingest.ingest_access_log(spark, str(incoming), root, ckpt, max_files_per_trigger=1)
    # a third run with nothing new adds nothing
    ingest.ingest_access_log(spark, str(incoming), root, ckpt, max_files_per_trigger=1)
    streamed = ingest.read_access_log(spark, root)
    parsed = logs.parse_access_log(spark.read.parquet(src))
    batch = parsed.where(F.col(logs.REJECT_COLUMN).isNull()).select(*logs.ACCESS_LOG_COLUMNS)
    assert streamed.count() == batch.count()
    assert rows(streamed) == rows(batch)


@pytest.mark.parametrize("job,flow,table", [
    (flow_jobs.token_usage_1m_flow, flows.TOKEN_USAGE_1M, "trace_spans"),
    (flow_jobs.model_status_1m_flow, flows.MODEL_STATUS_1M, "trace_spans"),
    (flow_jobs.operation_throughput_30s_flow, flows.OPERATION_THROUGHPUT_30S, "trace_spans"),
])
def test_rollup_stream_equals_batch(spark, medium, job, flow, table):
    streamed = job(spark, medium)
    batch = flow.batch(spark.read.parquet(os.path.join(medium, f"{table}.parquet")))
    assert rows(streamed) == rows(batch)


def test_access_statistics_stream_in_pieces(spark, medium, tmp_path):
    src = os.path.join(medium, "access_lines.parquet")
    folder = tmp_path / "pieces"
    split_table(spark, src, str(folder), 4)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for p in sorted(folder.glob("piece-*.parquet")):
        os.rename(p, incoming / p.name)
    root = str(tmp_path / "stats")
    flows.ACCESS_STATISTICS.run_stream(spark, str(incoming), root, str(tmp_path / "ckpt"))
    streamed = flows.ACCESS_STATISTICS.read(spark, root, spark.read.parquet(src).schema).drop("update_at")
    batch = flows.ACCESS_STATISTICS.batch(spark.read.parquet(src)).drop("update_at")
    assert rows(streamed) == rows(batch)


def test_high_size_count_boundary(spark):
    line = '1.2.3.4 - - [02/Mar/2026:01:14:22 -0700] "GET / HTTP/1.1" 200 {} "-" "a"'
    df = spark.createDataFrame([(line.format(550),), (line.format(551),)], "line string")
    row = flows.ACCESS_STATISTICS.batch(df).first()
    assert row["high_size_count"] == 1.0 and row["total_logs"] == 2 and row["avg_size"] == 550.5
