"""Keyed day tables, table declarations and the edge event stream."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from signalfold.plans import edge
from signalfold.sources import io, samples


def test_upsert_days_rewrites_touched_days_only(spark, tmp_path):
    schema = "metric string, labels map<string,string>, ts timestamp, value double, received_at timestamp"
    first = [("m", {"a": "1"}, datetime(2026, 3, 2, 1), 1.0, datetime(2026, 3, 2, 1)),
             ("m", {"a": "1"}, datetime(2026, 3, 3, 1), 5.0, datetime(2026, 3, 3, 1))]
    late = [("m", {"a": "1"}, datetime(2026, 3, 2, 1), 2.0, datetime(2026, 3, 4)),
            ("m", {"a": "1"}, datetime(2026, 3, 2, 1), 0.5, datetime(2026, 3, 1))]
    table = str(tmp_path / "samples")

    def load(rows, stage):
        keyed = samples.keyed_rows(spark.createDataFrame(rows, schema))
        io.upsert_days(spark, keyed, table, samples.latest_write, "ts", str(tmp_path / stage))

    load(first, "stage1")
    day3_files = sorted(os.listdir(os.path.join(table, "day=2026-03-03")))
    load(late, "stage2")
    got = {(r["ts"], r["value"]) for r in spark.read.parquet(table).collect()}
    assert got == {(datetime(2026, 3, 2, 1), 2.0), (datetime(2026, 3, 3, 1), 5.0)}
    assert sorted(os.listdir(os.path.join(table, "day=2026-03-03"))) == day3_files
    # the same input again leaves the table as it is
    load(late, "stage3")
    assert {(r["ts"], r["value"]) for r in spark.read.parquet(table).collect()} == got
    assert spark.read.parquet(table).count() == 2


def test_declared_lifetime(spark, tmp_path):
    path = str(tmp_path / "edge")
    spark.range(1).write.parquet(path)
    io.declare_table(spark, "edge_events_test", path, "30 days", ["colo", "country", "http_method"])
    assert io.table_lifetime(spark, "edge_events_test") == "30 days"


def test_edge_event_stream(spark, medium, tmp_path):
    src = os.path.join(medium, "edge_requests.parquet")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    edge.stream_edge_events(spark, src, root, ckpt)
    edge.stream_edge_events(spark, src, root, ckpt)
    streamed = edge.read_edge_events(spark, root)
    batch = edge.shape_edge_events(spark, medium)
    key = ["ts_ns", "cf_ray", "full_path", "latency_ms"]
    assert streamed.count() == batch.count()
    assert sorted(tuple(r) for r in streamed.select(*key).collect()) == sorted(tuple(r) for r in batch.select(*key).collect())


def test_keyed_samples_table_matches_query(spark, medium, tmp_path):
    from signalfold.plans import metrics

    table = str(tmp_path / "keyed")

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.select("series_id", "ts", "value").collect())

    stored = rows(metrics.upsert_metric_points(spark, medium, table=table))
    again = rows(metrics.upsert_metric_points(spark, medium, table=table))
    assert stored == again == rows(metrics.upsert_metric_points(spark, medium))


def test_expire_days(spark, tmp_path):
    from datetime import timedelta

    rows = [(datetime(2026, 3, 1, 1), "a"), (datetime(2026, 3, 2, 1), "b"), (datetime(2026, 3, 2, 23), "c"),
            (datetime(2026, 3, 3, 5), "d")]
    path = str(tmp_path / "events")
    io.write_append(spark.createDataFrame(rows, "ts timestamp, v string"), path, "ts")
    io.declare_table(spark, "expiring_events", path, "30 days")
    march3_files = sorted(os.listdir(os.path.join(path, "day=2026-03-03")))
    cutoff = datetime(2026, 3, 2, 12)
    changed = io.expire_days(spark, "expiring_events", "ts", cutoff, str(tmp_path / "stage1"))
    assert [str(d) for d in changed] == ["2026-03-01", "2026-03-02"]
    assert sorted(r["v"] for r in spark.table("expiring_events").collect()) == ["c", "d"]
    assert not os.path.exists(os.path.join(path, "day=2026-03-01"))
    assert sorted(os.listdir(os.path.join(path, "day=2026-03-03"))) == march3_files
    assert io.expire_days(spark, "expiring_events", "ts", cutoff, str(tmp_path / "stage2")) == []
    later = io.expire_days(spark, "expiring_events", "ts", cutoff + timedelta(days=1), str(tmp_path / "stage3"))
    assert [str(d) for d in later] == ["2026-03-02", "2026-03-03"]
    assert [r["v"] for r in spark.table("expiring_events").collect()] == []


def test_time_range_prunes_day_partitions(spark, tmp_path):
    import contextlib
    import io as text_io

    from signalfold.sources.tables import within

    rows = [(datetime(2026, 3, d, 12), d) for d in range(1, 6)]
    path = str(tmp_path / "days")
    io.write_append(spark.createDataFrame(rows, "ts timestamp, v int"), path, "ts")
    df = within(spark.read.parquet(path), "ts", datetime(2026, 3, 2), datetime(2026, 3, 3, 23))
    assert sorted(r["v"] for r in df.collect()) == [2, 3]
    out = text_io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in out.getvalue()
