"""Failed traces and close aircraft against plain-Python versions, and small cases of their edges."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from signalfold.plans import flights, services

FAILED = ("STATUS_CODE_ERROR", "Error")


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def plain_failed_traces(spans, logs):
    """``spans`` and ``logs`` as dicts; chains of parents end where a span would repeat."""
    spans = {(s["trace_id"], s["span_id"]): s for s in spans}
    errors = Counter(trace for trace in {json.dumps(r, sort_keys=True, default=str): r["trace_id"] for r in logs
                                         if (r["severity_text"] or "").lower() == "error"}.values())
    chains, failed_below, failures = {}, set(), defaultdict(list)
    for key, s in spans.items():
        if s["span_status_code"] in FAILED:
            chain = [key]
            while (up := (key[0], spans[chain[-1]]["parent_span_id"])) in spans and up not in chain:
                chain.append(up)
            chains[key] = chain
            failed_below.update(chain[1:])
            failures[key[0]].append(key)
    rows = {}
    for trace, keys in failures.items():
        origin = min(keys, key=lambda k: (k in failed_below, spans[k]["start_ns"], k[1]))
        o, root = spans[origin], spans[chains[origin][-1]]
        kinds = [e["attributes"].get("exception.type") for e in json.loads(o["span_events"]) if e["name"] == "exception"]
        rows[trace] = (
            trace, root["service_name"], root["span_name"], o["span_id"], o["service_name"], o["span_name"], len(chains[origin]) - 1,
            kinds[0] if kinds else None, len(keys), all(k in chains for k in chains[origin]), errors[trace])
    return rows


def test_failed_traces(spark, folder):
    spans, logs = ([r.asDict() for r in spark.read.parquet(f"{folder}/{n}.parquet").collect()] for n in ("trace_spans", "log_records"))
    got = {r.trace_id: tuple(r) for r in services.failed_traces(spark, folder).collect()}
    assert got == plain_failed_traces(spans, logs) and got


def test_origin_of_a_failure(spark, tmp_path):
    """Made-up traces: a failure that stops half way, two origins at once, an orphan, and failed spans in a loop."""
    rows = [
        ("t", "a", None, 1, "Ok"), ("t", "b", "a", 2, "Error"), ("t", "c", "b", 3, "Error"), ("t", "d", "b", 3, "Error"), ("t", "c", "b", 3, "Error"),
        ("u", "a", "gone", 5, "STATUS_CODE_ERROR"), ("v", "a", "b", 2, "Error"), ("v", "b", "a", 1, "Error"), ("w", "a", "", 1, "Ok")]
    spans = spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string, start_ns long, span_status_code string")
    events = '[{"name": "retry"}, {"name": "exception", "attributes": {"exception.type": "Timeout", "code": 5}}, {"name": "exception"}]'
    spans.withColumns({"service_name": F.concat(F.lit("s-"), "span_id"), "span_name": F.lit("get"), "span_events": F.lit(events)}).write.parquet(
        f"{tmp_path}/trace_spans.parquet")
    spark.createDataFrame(
        [("t", "ERROR", "x", {"k": "1"}), ("t", "ERROR", "x", {"k": "1"}), ("t", "error", "x", None), ("t", "info", "x", {}), (None, "error", "x", {})],
        "trace_id string, severity_text string, body string, log_attributes map<string,string>").write.parquet(f"{tmp_path}/log_records.parquet")
    got = services.failed_traces(spark, str(tmp_path)).orderBy("trace_id").collect()
    assert [tuple(r) for r in got] == [
        ("t", "s-a", "get", "c", "s-c", "get", 2, "Timeout", 3, False, 2),
        ("u", "s-a", "get", "a", "s-a", "get", 0, "Timeout", 1, True, 0),
        ("v", "s-a", "get", "b", "s-b", "get", 1, "Timeout", 2, True, 0)]


def km(a, b):
    (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, p[:2])) for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def plain_encounters(states, max_km, max_m):
    moments, pairs = defaultdict(dict), defaultdict(list)
    for s in states:
        place = (s["longitude"], s["latitude"], s["baro_altitude"])
        if all(v is not None and math.isfinite(v) for v in place):
            moments[s["ts"]][s["icao24"]] = place
    for ts, there in moments.items():
        names = sorted(there)
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                if abs(there[a][2] - there[b][2]) <= max_m and (d := km(there[a], there[b])) <= max_km:
                    pairs[a, b].append((ts, d))
    return {k: (len(v), min(v)[0], max(v)[0], pytest.approx(min(d for _, d in v), abs=1e-6)) for k, v in pairs.items()}


@pytest.mark.parametrize("limits", [(9.26, 304.8), (400.0, 3000.0)])
def test_aircraft_encounters(spark, folder, limits):
    states = [r.asDict() for r in flights.ingest_flight_states(spark, folder).collect()]
    got = {(r[0], r[1]): tuple(r)[2:] for r in flights.aircraft_encounters(spark, folder, *limits).collect()}
    assert got == plain_encounters(states, *limits)


def test_close_pairs_at_the_edges_of_the_map(spark):
    """Across 180° longitude, over a pole, at one spot, and many positions around the globe."""
    places = [("a", 179.99, 10.0), ("b", -179.99, 10.0), ("c", 0.0, 89.98), ("d", 180.0, 89.98), ("e", 5.0, 5.0), ("f", 5.0, 5.0), ("g", 5.0, 5.08)]
    places += [(f"x{i}", math.sin(i) * 180, math.cos(i * 7) * 90) for i in range(300)]
    rows = [{"icao24": n, "ts": 1, "longitude": x, "latitude": y, "baro_altitude": 100.0} for n, x, y in places]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "icao24 string, ts long, longitude double, latitude double, baro_altitude double")
    for limit in (9.26, 900.0):
        got = flights.close_pairs(frame, limit, 0.0).collect()
        want = plain_encounters(rows, limit, 0.0)
        assert {(r.icao24_a, r.icao24_b) for r in got} == set(want) and len(got) == len(want)
        assert {("a", "b"), ("c", "d"), ("e", "f"), ("e", "g"), ("f", "g")} <= set(want)
