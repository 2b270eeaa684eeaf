"""Sessions, retention, service maps, self times, call records, flown legs and stored samples against plain-Python versions."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from signalfold.plans import flights, llm, metrics, services

SCALES = ["sf0.001", "odd"]


def table(spark, folder, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


def same(got, want):
    """Rows keyed by their leading columns; floats within rounding."""
    got = [tuple(r) for r in got]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=str), sorted(want, key=str)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert a == b or (isinstance(b, float) and a == pytest.approx(b, rel=1e-9, abs=1e-6)), (g, w)


@pytest.fixture(params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def spans_once(spark, folder):
    return {(r["trace_id"], r["span_id"]): r for r in table(spark, folder, "trace_spans")}


def test_service_dependencies(spark, folder):
    spans, calls = spans_once(spark, folder), defaultdict(list)
    for (trace, _), s in spans.items():
        parent = spans.get((trace, s["parent_span_id"])) if s["parent_span_id"] else None
        if parent and parent["service_name"] != s["service_name"]:
            calls[s["timestamp"].date(), parent["service_name"], s["service_name"]].append(s)
    want = [(*k, len(v), sum(s["span_status_code"] in ("STATUS_CODE_ERROR", "Error") for s in v), len({s["trace_id"] for s in v}),
             sum(s["duration_nano"] for s in v) / len(v) / 1e6) for k, v in calls.items()]
    same(services.service_dependencies(spark, folder).collect(), want)


def own_time(span, children):
    start, end = span["start_ns"], span["start_ns"] + max(span["duration_nano"], 0)
    covered, reached = 0, start
    for lo, hi in sorted((c["start_ns"], c["start_ns"] + max(c["duration_nano"], 0)) for c in children):
        lo, hi = max(lo, reached), min(hi, end)
        if hi > lo:
            covered, reached = covered + hi - lo, hi
    return end - start - covered


def test_operation_self_time(spark, folder):
    spans, children = spans_once(spark, folder), defaultdict(list)
    for (trace, span), s in spans.items():
        if s["parent_span_id"] and s["parent_span_id"] != span:
            children[trace, s["parent_span_id"]].append(s)
    sums = defaultdict(lambda: [0, 0, 0])
    for key, s in spans.items():
        row = sums[s["service_name"], s["span_name"]]
        row[0], row[1], row[2] = row[0] + 1, row[1] + max(s["duration_nano"], 0), row[2] + own_time(s, children[key])
    whole = sum(r[2] for r in sums.values())
    same(services.operation_self_time(spark, folder).collect(),
         [(*k, n, t / 1e6, own / 1e6, 100 * own / whole) for k, (n, t, own) in sums.items()])


def test_covered_time_across_slices(spark):
    # one long interval reaches over later slices; equal starts and touching ends
    rows = [("a", 0, 0, 90), ("a", 1, 12, 14), ("a", 1, 12, 15), ("a", 9, 95, 97), ("a", 9, 97, 99), ("b", 0, 1, 2), ("b", 3, 30, 40), ("b", 3, 35, 50)]
    got = services.covered_time(spark.createDataFrame(rows, "k string, slice long, lo long, hi long"), ["k"]).collect()
    assert dict(map(tuple, got)) == {"a": 94, "b": 21}


FAMILIES = {"IPhonePlayer": "ios", "Android": "android", "PS5": "console", "XboxOne": "console", "Switch": "console"}


def family(platform):
    return "pc" if platform.endswith(("Player", "Editor")) and platform != "IPhonePlayer" else FAMILIES.get(platform, platform.lower())


def message(body):
    try:
        body = json.loads(body)
    except ValueError:
        return "user", None
    inner = body.get("message") or {}
    return inner["role"] if isinstance(inner.get("role"), str) else "user", inner.get("content", body.get("content"))


def test_llm_calls(spark, folder):
    records = {str(r): r for r in table(spark, folder, "log_records") if r["scope_name"] == "opentelemetry.instrumentation.llm"}
    messages = defaultdict(list)
    for r in records.values():
        messages[r["trace_id"], r["span_id"]].append((r["timestamp"], r["body"]))
    want = {}
    for key, s in spans_once(spark, folder).items():
        a = s["span_attributes"]
        if "gen_ai.system" in a:
            tokens = [int(a[f"gen_ai.usage.{n}_tokens"]) if f"gen_ai.usage.{n}_tokens" in a else None for n in ("input", "output")]
            want[key] = (s["timestamp"], a.get("gen_ai.request.model"), a.get("gen_ai.response.finish_reasons"), *tokens,
                         round(((tokens[0] or 0) * 0.15 + (tokens[1] or 0) * 0.6) / 1e6, 12), [message(b) for _, b in sorted(messages[key])])
    got = {(r["trace_id"], r["span_id"]): (r["started_at"], r["model"], r["finish_reasons"], r["input_tokens"], r["output_tokens"],
                                           round(r["cost_usd"], 12), [tuple(m) for m in r["messages"]])
           for r in llm.llm_calls(spark, folder).collect()}
    assert got == want


def kilometres(a, b):
    """Great-circle distance from the angle between two unit vectors."""
    va, vb = ([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)] for la, lo in (map(math.radians, p) for p in (a, b)))
    cross = [va[1] * vb[2] - va[2] * vb[1], va[2] * vb[0] - va[0] * vb[2], va[0] * vb[1] - va[1] * vb[0]]
    return 6371 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(va, vb)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flight_legs(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    states = defaultdict(list)
    for s in flights.ingest_flight_states(spark, folder).withColumn("at", F.unix_seconds("ts")).collect():
        states[s["icao24"]].append(s)
    want = []
    for r in {str(d): d for d in table(spark, folder, "departures")}.values():
        mine = sorted((s for s in states[r["icao24"]] if r["first_seen"] <= s["at"] <= r["last_seen"]), key=lambda s: s["at"])
        at = [(s["latitude"], s["longitude"]) for s in mine
              if all(v is not None and math.isfinite(v) for v in (s["latitude"], s["longitude"]))]
        top, speed = ([s[c] for s in mine if s[c] is not None and not math.isnan(s[c])] for c in ("baro_altitude", "velocity"))
        want.append((r["icao24"], r["callsign"], r["est_departure_airport"], r["est_arrival_airport"], r["first_seen"], r["last_seen"],
                     len(mine), len(at), float(sum(map(kilometres, at, at[1:]))), max(top, default=None),
                     sum(speed) / len(speed) if speed else None))
    assert any(w[7] > 1 for w in want)
    same(flights.flight_legs(spark, folder).collect(), want)


@pytest.mark.parametrize("batches", [2, 5])
def test_stored_samples_do_not_depend_on_the_batches(spark, odd, tmp_path, batches):
    stored = metrics.write_keyed_samples(spark, odd, str(tmp_path / "samples"), batches)
    best = {}
    for p in table(spark, odd, "metric_points"):
        labels = ",".join(f'{k}="{v}"' for k, v in sorted(p["labels"].items()))
        key, order = (f'{p["metric"]}{{{labels}}}', p["ts"]), (p["received_at"], math.isnan(p["value"]), p["value"])
        if key not in best or order > best[key]:
            best[key] = order
    got = stored.collect()
    assert len(got) == len(best) and all(r["day"] == r["ts"].date() for r in got)
    assert {(r["series_id"], r["ts"]): (r["received_at"], str(r["value"])) for r in got} == {k: (o[0], str(o[2])) for k, o in best.items()}


def test_a_batch_leaves_other_days_alone(spark, odd, tmp_path):
    from signalfold.sources import samples
    from signalfold.sources.io import upsert_days

    path = str(tmp_path / "samples")
    metrics.write_keyed_samples(spark, odd, path)
    before = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "samples").rglob("*.parquet")}
    rows = samples.keyed_rows(spark.read.parquet(os.path.join(odd, "metric_points.parquet")))
    day = rows.agg(F.min("ts")).first()[0].date()
    one = rows.where((F.col("ts") >= F.lit(day)) & (F.col("ts") < F.lit(day + timedelta(days=1))))
    upsert_days(spark, one, path, samples.latest_write, "ts", str(tmp_path / "staging"))
    after = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "samples").rglob("*.parquet")}
    assert {f for f in before if f"day={day}" not in f} == {f for f in after if f"day={day}" not in f}
    assert all(after[f] == before[f] for f in after if f"day={day}" not in f)
