"""Latency sketches on real spans: every estimate within the allowed relative error of the exact rank value."""

import math
import os
from collections import defaultdict
from datetime import timezone

import pytest

from signalfold.plans import flows as flow_jobs
from signalfold.streaming import flows

BOUND = 0.05


def exact(values, q):
    values = sorted(values)
    return values[math.floor(q * (len(values) - 1))]


def window_start(ts, seconds):
    epoch = int(ts.replace(tzinfo=timezone.utc).timestamp() if ts.tzinfo is None else ts.timestamp())
    return epoch - epoch % seconds


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_latency_and_rollup(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    spans = spark.read.parquet(os.path.join(folder, "trace_spans.parquet"))
    llm = [r for r in spans.select("span_attributes", "timestamp", "duration_nano").collect()
           if "gen_ai.system" in (r["span_attributes"] or {})]
    by_minute, by_hour = defaultdict(list), defaultdict(list)
    for r in llm:
        if r["duration_nano"] is None:
            continue
        model = r["span_attributes"].get("gen_ai.request.model")
        by_minute[(model, window_start(r["timestamp"], 60))].append(r["duration_nano"])
        by_hour[(model, window_start(r["timestamp"], 3600))].append(r["duration_nano"])
    qs = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    for table, truth in ((flow_jobs.model_latency_1m_flow(spark, folder), by_minute),
                         (flow_jobs.rollup_latency_sketches(spark, folder), by_hour)):
        rows = table.collect()
        assert {(r["model"], window_start(r["time_window"], 60 if truth is by_minute else 3600)) for r in rows
                if r["p50_ms"] is not None} == set(truth)
        for r in rows:
            values = truth.get((r["model"], window_start(r["time_window"], 60 if truth is by_minute else 3600)))
            if not values:
                continue
            for name, q in qs.items():
                v = exact(values, q) / 1e6
                assert abs(r[name] - v) <= BOUND * v + 1e-9, (r, name, v)


def test_http_latency_30s(spark, medium):
    rows = flow_jobs.http_latency_30s_flow(spark, medium).collect()
    spans = spark.read.parquet(os.path.join(medium, "trace_spans.parquet")).where("span_kind = 'SPAN_KIND_SERVER'")
    truth = defaultdict(list)
    for r in spans.select("span_name", "timestamp", "duration_nano").collect():
        truth[(r["span_name"], window_start(r["timestamp"], 30))].append(r["duration_nano"])
    assert len(rows) == len(truth)
    for r in rows:
        values = truth[(r["span_name"], window_start(r["time_window"], 30))]
        assert r["request_count"] == len(values)
        for name, q in {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}.items():
            v = exact(values, q) / 1e6
            assert abs(r[name] - v) <= 0.01 * v + 1e-9 if len(set(values)) <= 128 else abs(r[name] - v) <= BOUND * v
