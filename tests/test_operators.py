"""Operators against hand-computed cases and brute-force versions."""

import math
import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalfold.operators import percentiles, sketch, traces
from signalfold.operators.chords import key_hits
from signalfold.sources.samples import series_id, upsert_points

from plain_rules import brute_chords

T0 = datetime(2026, 3, 2, 0, 0, 0)


def samples(spark, points, labels=None):
    labels = labels or {"instance": "a"}
    rows = [("m", labels, T0 + timedelta(seconds=s), float(v)) for s, v in points]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    return df.select(series_id("metric", "labels").alias("series_id"), "metric", "labels", "ts", "value")


def test_series_id_sorted(spark):
    df = spark.createDataFrame([("up", {"job": "n", "instance": "a"}), ("up", {})], "metric string, labels map<string,string>")
    assert [r[0] for r in df.select(series_id("metric", "labels")).collect()] == ['up{instance="a",job="n"}', "up{}"]


def test_upsert_latest_write_wins(spark):
    rows = [
        ("m", {"a": "1"}, T0, 1.0, T0 + timedelta(seconds=5)),
        ("m", {"a": "1"}, T0, 2.0, T0 + timedelta(seconds=9)),
        ("m", {"a": "1"}, T0 + timedelta(seconds=15), 3.0, T0),
        ("m", {"a": "1"}, T0 + timedelta(seconds=15), float("nan"), T0),
    ]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double, received_at timestamp")
    got = {r["ts"]: r["value"] for r in upsert_points(df).collect()}
    assert got[T0] == 2.0 and math.isnan(got[T0 + timedelta(seconds=15)])
    twice = upsert_points(df.unionByName(df)).collect()
    assert len(twice) == 2


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [("a" if rng.random() < 0.7 else "b", round(rng.expovariate(0.1), 1)) for _ in range(500)]
    rows += [("c", 5.0), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in percentiles.exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for k in ("a", "b", "c"):
        vals = np.array([v for kk, v in rows if kk == k])
        assert got[k]["p50"] == pytest.approx(np.percentile(vals, 50))
        assert got[k]["p95"] == pytest.approx(np.percentile(vals, 95))
    assert "d" not in got or got["d"]["p50"] is None


def test_sketch_error_bound_and_merge_order(spark):
    rng = random.Random(11)
    values = [rng.lognormvariate(15, 2) for _ in range(3000)] + [0.0] * 50
    df = spark.createDataFrame([("g", i % 7, v) for i, v in enumerate(values)], "g string, part int, v double")
    whole = sketch.sketch_state(df, ["g"], "v")
    state = whole.first()["sketch"]
    assert len(state["buckets"]) <= 128 and state["count"] == len(values) and state["zeros"] == 50
    alpha = 0.01
    for _ in range(state["level"]):
        alpha = 2 * alpha / (1 + alpha * alpha)
    ordered = sorted(values)
    qs = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p01": 0.01}
    est = sketch.quantiles(sketch.from_state(whole, ["g"]), ["g"], qs).first()
    for name, q in qs.items():
        v = ordered[math.floor(q * (len(values) - 1))]
        assert abs(est[name] - v) <= alpha * v + 1e-9
    # merging per-part sketches in any grouping gives the same state as one sketch
    parts = sketch.sketch_state(df, ["g", "part"], "v").select("g", "sketch")
    merged = sketch.to_state(sketch.collapse(sketch.from_state(parts, ["g"]), ["g"]), ["g"]).first()["sketch"]
    assert merged["count"] == state["count"] and merged["zeros"] == state["zeros"]
    assert merged["level"] == state["level"] and merged["buckets"] == state["buckets"]


def test_span_tree_orphans_and_loops(spark):
    spans = [
        ("t", "r", None, 0), ("t", "c1", "r", 1_000_000), ("t", "c2", "c1", 3_000_000), ("t", "c2", "c1", 3_000_000),
        ("t", "o", "missing", 5_000_000), ("t", "x", "y", 0), ("t", "y", "x", 0), ("u", "s", "s", 0), ("u", "e", "", 0),
    ]
    df = spark.createDataFrame(spans, "trace_id string, span_id string, parent_span_id string, start_ns long")
    got = {(r["trace_id"], r["span_id"]): r for r in traces.span_tree(df).collect()}
    assert len(got) == 8
    c2 = got[("t", "c2")]
    assert (c2["depth"], c2["root_span_id"], c2["path"], c2["offset_ms"], c2["orphan"]) == (2, "r", "r/c1/c2", 3.0, False)
    assert got[("t", "o")]["orphan"] is True and got[("t", "o")]["depth"] == 0
    assert (got[("t", "x")]["root_span_id"], got[("t", "x")]["path"]) == ("y", "y/x")
    assert got[("u", "s")]["depth"] == 0 and got[("u", "e")]["root_span_id"] == "e"


def test_key_chords_example(spark):
    ev = [("d", T0, "Key.shift", "press"), ("d", T0 + timedelta(seconds=1), "Key.cmd", "press"),
          ("d", T0 + timedelta(seconds=2), "'s'", "press"), ("d", T0 + timedelta(seconds=3), "Key.alt", "release")]
    df = spark.createDataFrame(ev, "device_id string, ts timestamp, key string, action string")
    assert [r["hits"] for r in key_hits(df).collect()] == ["Key.cmd+Key.shift+'s'"]


def test_key_chords_match_brute_force(spark, medium):
    raw = spark.read.parquet(os.path.join(medium, "key_events.parquet"))
    events = [tuple(r) for r in raw.select("device_id", "ts", "key", "action").collect()]
    got = sorted(tuple(r) for r in key_hits(raw).collect())
    assert got == brute_chords(events)


def test_key_chords_odd_rows(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "key_events.parquet"))
    events = [tuple(r) for r in raw.select("device_id", "ts", "key", "action").collect()]
    got = sorted(tuple(r) for r in key_hits(raw).collect())
    assert got == brute_chords(events)


def test_exact_percentiles_hot_group_spans_partitions(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 100000))) for _ in range(20000)]
    rows += [(f"k{i}", float(i)) for i in range(50)] + [(None, 7.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    # keep the small test input in several range partitions, as a large input would be
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = df.groupBy("k", "v").count().repartitionByRange("k", "v")
        parts = spread.where(F.col("k") == "hot").select(F.spark_partition_id()).distinct().count()
        assert parts > 1
        got = {r["k"]: r for r in percentiles.exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p99": 0.99}, "n").collect()}
        overall = percentiles.exact_percentiles(df, [], "v", {"p95": 0.95}).first()["p95"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot = np.array([v for k, v in rows if k == "hot"])
    assert got["hot"]["p50"] == pytest.approx(np.percentile(hot, 50))
    assert got["hot"]["p99"] == pytest.approx(np.percentile(hot, 99))
    assert got["hot"]["n"] == 20000
    assert got[None]["p50"] == pytest.approx(8.0) and got["k3"]["p99"] == 3.0
    assert overall == pytest.approx(np.percentile(np.array([v for _, v in rows]), 95))


def test_rows_to_columns_running_total_ratio(spark):
    from signalfold.operators.frames import ratio, rows_to_columns, running_total

    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 5), ("a", "x", 3)], "k string, c string, v int")
    wide = {r["k"]: (r["x"], r["y"]) for r in rows_to_columns(df, ["k"], "c", "v", ["x", "y"]).collect()}
    assert wide == {"a": (4, 2), "b": (5, 0)}
    win = spark.createDataFrame([(1, 2.0), (2, 3.0), (2, 1.0), (3, 4.0)], "w int, cost double")
    got = [(r["w"], r["running_total"]) for r in running_total(win, "cost", "w").orderBy("w", "cost").collect()]
    assert got == [(1, 2.0), (2, 6.0), (2, 6.0), (3, 10.0)]
    r = spark.createDataFrame([(3, 0), (1, 3)], "n int, d int").select(ratio("n", "d", 100, 2).alias("r")).collect()
    assert [x["r"] for x in r] == [300.0, 33.33]


def test_span_tree_equals_walking_up(spark):
    """Random parents, made up for the test: long chains, loops, spans that name themselves and missing parents."""
    rng = random.Random(5)
    parent = {str(i): rng.choice([None, "", "gone", str(i), str(rng.randrange(60))]) if i % 7 == 0 else str(max(i - 1, 0)) for i in range(60)}
    parent |= {f"deep{i}": f"deep{i - 1}" if i else None for i in range(40)}
    start = {s: n * 1_000_000 for n, s in enumerate(parent)}
    df = spark.createDataFrame([("t", s, p, start[s]) for s, p in parent.items()] * 2, "trace_id string, span_id string, parent_span_id string, start_ns long")
    want = set()
    for span in parent:
        path = [span]
        while (up := parent[path[-1]]) in parent and up not in path:
            path.append(up)
        orphan = bool(parent[span]) and parent[span] not in parent
        want.add((span, len(path) - 1, path[-1], "/".join(reversed(path)), (start[span] - start[path[-1]]) / 1e6, orphan))
    got = traces.span_tree(df).select("span_id", "depth", "root_span_id", "path", "offset_ms", "orphan").collect()
    assert len(got) == len(parent) and {tuple(r) for r in got} == want
