"""Stored rollups: one row per key and window whatever the batches, and statistics that outlive the raw rows."""

import os
from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from signalfold.plans import access, edge
from signalfold.sources.io import write_append
from signalfold.streaming import flows


def stats(rows):
    """{(day, status): (rows, min, max, mean, above 550)} of accepted access rows."""
    sizes = defaultdict(list)
    for r in rows:
        sizes[r["access_time"].date(), r["status"]].append(r["size"])
    return {k: (len(v), min(v), max(v), round(sum(v) / len(v), 6), float(sum(s > 550 for s in v))) for k, v in sizes.items()}


def test_access_history_outlives_raw_rows(spark, odd, tmp_path):
    rows = access.accepted_access_log(spark, odd).collect()
    now = datetime(2026, 4, 4, 7, 30, tzinfo=timezone.utc)  # cuts a day in two
    root = str(tmp_path / "history")
    for _ in range(2):  # the second run finds nothing new and changes nothing
        got = access.access_history(spark, odd, now=now, root=root).collect()
        assert {(r["day"], r["status"]): (*r[2:5], round(r["avg_size"], 6), r["high_size_count"]) for r in got} == stats(rows)
        kept = defaultdict(int)
        for r in rows:
            if r["access_time"] >= datetime(2026, 3, 5, 7, 30):
                kept[r["access_time"].date(), r["status"]] += 1
        assert {(r["day"], r["status"]): r["raw_rows"] for r in got if r["raw_rows"]} == kept and len(kept) < len(got)


def test_access_history_after_everything_expired(spark, small):
    got = access.access_history(spark, small, now=datetime(2030, 1, 1, tzinfo=timezone.utc)).collect()
    assert got and all(r["raw_rows"] == 0 and r["total_logs"] > 0 for r in got)


def test_rollup_batches_retried_and_late(spark, medium, tmp_path):
    spans = spark.read.parquet(os.path.join(medium, "trace_spans.parquet"))
    part = F.pmod(F.hash("trace_id"), F.lit(3))
    root, flow = str(tmp_path / "tokens"), flows.TOKEN_USAGE_1M
    for batch_id in (0, 1, 1, 2, 2):  # two batches are retried; each holds rows of all days, so later ones are late
        flow.write_batch(spans.where(part == batch_id), batch_id, root)
    want = defaultdict(lambda: [0, None, None])
    for s in spans.select("timestamp", "span_attributes").collect():
        a = s["span_attributes"]
        if "gen_ai.system" in a:
            model = a.get("gen_ai.request.model")
            row = want[model, s["timestamp"].replace(second=0, microsecond=0)]
            row[0] += model is not None
            for i, name in ((1, "input"), (2, "output")):
                if f"gen_ai.usage.{name}_tokens" in a:
                    row[i] = (row[i] or 0.0) + float(a[f"gen_ai.usage.{name}_tokens"])
    stored = flow.stored(spark, root, spans.schema).collect()
    assert len(stored) == len(want) and {(r[0], r[1]): list(r[2:]) for r in stored} == want


def test_stored_sketches_stay_small(spark, medium, tmp_path):
    spans = spark.read.parquet(os.path.join(medium, "trace_spans.parquet")).withColumn("timestamp", F.date_trunc("day", "timestamp"))
    root = str(tmp_path / "latency")
    for batch_id in range(2):
        flows.HTTP_LATENCY_30S.write_batch(spans.where(F.pmod(F.hash("span_id"), F.lit(2)) == batch_id), batch_id, root)
    rows = flows.HTTP_LATENCY_30S.stored(spark, root, spans.schema).collect()
    assert len({(r["span_name"], r["time_window"]) for r in rows}) == len(rows)
    assert max(len(r["sketch"]["buckets"]) for r in rows) <= 128
    assert sum(r["sketch"]["count"] for r in rows) == spans.where("span_kind = 'SPAN_KIND_SERVER'").count()


def test_edge_table_keeps_later_days(spark, odd, tmp_path):
    path, now = str(tmp_path / "edge"), datetime(2026, 4, 4, 7, 30, tzinfo=timezone.utc)
    events = edge.shape_edge_events(spark, odd).drop("ts_ns")
    write_append(events, path, "ts", ["colo"])

    def later_files():
        return {str(f) for f in (tmp_path / "edge").rglob("*.parquet") if f.parent.name > "day=2026-03-05"}

    before = later_files()
    for _ in range(2):  # the second run changes nothing
        kept = edge.apply_edge_retention(spark, odd, now, path)
        want = events.where(F.col("ts") >= F.lit(datetime(2026, 3, 5, 7, 30))).select(*kept.columns)
        assert 0 < kept.count() < events.count()
        assert sorted(map(str, kept.collect())) == sorted(map(str, want.collect()))
        assert later_files() == before


def test_streamed_edge_events_expire(spark, odd, tmp_path):
    root = str(tmp_path / "edge")
    edge.stream_edge_events(spark, os.path.join(odd, "edge_requests.parquet"), root, str(tmp_path / "checkpoint"))
    total = edge.read_edge_events(spark, root).count()
    kept = edge.apply_edge_retention(spark, odd, datetime(2026, 4, 4, 7, 30, tzinfo=timezone.utc), f"{root}/{edge.EDGE_EVENTS_TABLE}")
    late = edge.shape_edge_events(spark, odd).where(F.col("ts") >= F.lit(datetime(2026, 3, 5, 7, 30)))
    assert 0 < kept.count() == late.count() == edge.read_edge_events(spark, root).count() < total
