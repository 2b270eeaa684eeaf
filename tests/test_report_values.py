"""Reports against their rules in plain Python, over tables with nulls and repeated rows."""

import json
import math
import os
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from signalfold.plans import access, edge, flights, llm, logs, metrics, profile

LLM_SCOPE = "opentelemetry.instrumentation.llm"


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def half_up(x, digits):
    return math.floor(x * 10**digits + 0.5) / 10**digits


def texts(rows):
    return sorted(map(str, rows))


def llm_spans(spark, folder):
    return [r for r in table(spark, folder, "trace_spans") if "gen_ai.system" in r.span_attributes]


def tokens(span, kind):
    text = span.span_attributes.get(f"gen_ai.usage.{kind}_tokens")
    return int(text) if text is not None and re.fullmatch("[0-9]+", text) else None


@pytest.mark.parametrize("colo,window", [(None, None), (None, 90), ("DEV", "0"), (None, 0.5)])
def test_colo_stats(spark, odd, colo, window):
    events = edge.edge_events(spark, odd).collect()
    minutes = 5 if window is None else min(60, max(1, float(window)))
    chosen = colo or min((-r.ts_ns, r.colo) for r in events if re.fullmatch("[A-Z]{3,4}", r.colo))[1]
    since, routes = max(r.ts for r in events) - timedelta(minutes=minutes), defaultdict(list)
    for r in events:
        if r.colo == chosen and r.ts > since:
            routes[r.path_group].append(r)
    want = [(k, len(v), float(np.quantile([r.latency_ms for r in v], 0.95)), sum(r.http_status >= 400 for r in v), float(minutes)) for k, v in routes.items()]
    want.sort(key=lambda r: (-r[2], r[0]))
    got = [tuple(r) for r in edge.colo_stats(spark, odd, colo, window).collect()]
    assert [r[:2] + r[3:] for r in got] == [r[:2] + r[3:] for r in want[:20]] and [r[2] for r in got] == pytest.approx([r[2] for r in want[:20]])
    with pytest.raises(ValueError):
        edge.colo_stats(spark, odd, "toolong")


def test_recent_edge_errors(spark, odd):
    errors = [r for r in edge.edge_events(spark, odd).collect() if r.http_status >= 400]
    errors.sort(key=lambda r: (-r.ts_ns, r.cf_ray, r.full_path, r.colo))
    columns = ("ts", "http_status", "colo", "country", "http_method", "full_path", "latency_ms", "cf_ray")
    assert [tuple(r) for r in edge.recent_edge_errors(spark, odd).collect()] == [tuple(r[c] for c in columns) for r in errors[:50]]


def test_aircraft_reports(spark, odd):
    states, columns = flights.ingest_flight_states(spark, odd).collect(), flights.STATE_COLUMNS
    newest = {}
    for r in sorted(states, key=lambda r: r.ts):
        newest[r.icao24] = tuple(r[c] for c in columns)
    assert texts(tuple(r) for r in flights.latest_aircraft_state(spark, odd).collect()) == texts(newest.values())

    busiest = min(Counter(r.icao24 for r in states).items(), key=lambda x: (-x[1], x[0]))[0]
    track = sorted((r for r in states if r.icao24 == busiest), key=lambda r: r.ts, reverse=True)[:500]
    assert [(r.icao24, r.ts, r.longitude) for r in flights.aircraft_track(spark, odd).collect()] == [(r.icao24, r.ts, r.longitude) for r in track]

    departures = {tuple(r) for r in table(spark, odd, "departures") if r.est_departure_airport == "EQHA"}
    first_seen = {r: dict(zip(("icao24", "callsign", "from", "to", "first", "last"), r))["first"] for r in departures}
    now = max(first_seen.values())
    chosen = {r[0] for r in sorted((r for r in departures if now - 1800 <= first_seen[r]), key=lambda r: (-first_seen[r], r[0]))[:10]}
    want = [tuple(r[c] for c in columns) for r in states if r.icao24 in chosen and now - 1800 <= r.ts.timestamp() <= now]
    assert texts(tuple(r) for r in flights.tracked_departures(spark, odd).collect()) == texts(want)


def test_proxy_reports(spark, odd):
    rows = access.ingest_proxy_log(spark, odd).collect()
    shares = Counter(r.ua_platform for r in rows)
    assert {r[0]: (r[1], r[2]) for r in access.platform_share(spark, odd).collect()} == {k: (n, pytest.approx(100 * n / len(rows), abs=0.0051)) for k, n in shares.items()}
    newest = sorted((r.access_time for r in rows), reverse=True)[:50]
    assert [r.access_time for r in access.recent_proxy_requests(spark, odd).collect()] == newest


def test_llm_cost_and_errors(spark, odd):
    usage, status = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0])
    for r in llm_spans(spark, odd):
        model = r.span_attributes.get("gen_ai.request.model")
        row = usage[model, minute(r.timestamp)]
        for i, n in enumerate((model is not None, tokens(r, "input") or 0, tokens(r, "output") or 0)):
            row[i] += n
        for key in (model, "*"):
            status[key][0] += model is not None
            status[key][1] += model is not None and r.span_status_code == "STATUS_CODE_ERROR"
    cost = {k: (i * 0.15 + o * 0.60) / 1e6 for k, (_, i, o) in usage.items()}
    got = {(r.model, r.time_window): (r.cost_usd, r.cost_per_request, r.cumulative_cost) for r in llm.llm_cost(spark, odd).collect()}
    assert got.keys() == cost.keys()
    for k, (usd, per_request, total) in got.items():
        assert usd == pytest.approx(cost[k]) and per_request == pytest.approx(cost[k] / max(usage[k][0], 1), abs=6e-7)
        assert total == pytest.approx(sum(c for (_, t), c in cost.items() if t <= k[1]))
    rates = {r.model: tuple(r)[1:] for r in llm.llm_error_rates(spark, odd).collect()}
    assert rates == {k: (n, e, half_up(100 * e / n, 1) if n else None) for k, (n, e) in status.items()}


def test_conversations(spark, odd):
    def parsed(body):
        try:
            value = json.loads(body)
        except ValueError:
            return {}
        return value if isinstance(value, dict) else {}

    records, rows, prompts = [r for r in table(spark, odd, "log_records") if r.scope_name == LLM_SCOPE], [], defaultdict(list)
    for r in records:
        body = parsed(r.body)
        message = body.get("message") if isinstance(body.get("message"), dict) else {}
        role = message["role"] if isinstance(message.get("role"), str) else "user"
        content = message.get("content") if message.get("content") is not None else body.get("content")
        rows.append((r.timestamp, r.trace_id, r.span_id, role, content, r.body))
        if "role" not in message:
            prompts[r.trace_id, r.span_id].append(body.get("content"))

    def newest(chosen):
        return [r[:5] for r in sorted(chosen, key=lambda r: (-r[0].timestamp(), r[1] or "", r[2] or "", r[4] or ""))[:20]]

    assert [tuple(r) for r in llm.conversation_messages(spark, odd).collect()] == newest(rows)
    word = Counter(w for r in rows for w in set(re.findall("[A-Za-z]{5,}", r[5]))).most_common(40)[-1][0]
    found = [r for r in rows if re.search(rf"(?<![^\W_]){word}(?![^\W_])", r[5])]
    assert found and [tuple(r) for r in llm.conversation_search(spark, odd, term=word).collect()] == newest(found)

    joined = [(tokens(s, "input"), s.trace_id, s.span_id, text, s.span_attributes.get("gen_ai.request.model"), tokens(s, "output"))
              for s in llm_spans(spark, odd) for text in prompts.get((s.trace_id, s.span_id), ())]
    joined.sort(key=lambda r: (r[0] is None, -(r[0] or 0), r[1], r[2], r[3] or ""))
    assert [tuple(r) for r in llm.costliest_prompts(spark, odd).collect()] == [(r[1], r[4], r[0], r[5], r[3]) for r in joined[:10]]


def test_series_selection_and_periods(spark, odd):
    samples = metrics.upsert_metric_points(spark, odd).collect()
    up = [r for r in samples if r.metric == "nginx_up" and re.fullmatch("proxy-.*", r.labels.get("instance", ""), re.S)]
    assert up and texts(metrics.select_series(spark, odd).collect()) == texts(up)

    kept = [r for r in samples if not re.fullmatch("dev.*", r.labels.get("job", "")) and not re.fullmatch("5..", r.labels.get("status_code", ""))]
    assert texts(metrics.relabel_samples(spark, odd).collect()) == texts(r.__class__(**(r.asDict() | {"series_id": "otel_" + r.series_id, "metric": "otel_" + r.metric})) for r in kept)

    periods, want = defaultdict(list), [(r.metric, r.labels, r.ts, r.value) for r in samples]
    for r in samples:
        periods[r.series_id, r.ts.replace(second=r.ts.second // 30 * 30, microsecond=0)].append(r)
    for (_, start), own in periods.items():
        numbers = [r.value for r in own if not math.isnan(r.value)] or [math.nan]
        want += [(own[0].metric + name, own[0].labels, start, fn(numbers)) for name, fn in (("_min", min), ("_max", max))]
    plain = texts((m, sorted(labels.items()), t, v) for m, labels, t, v in want)
    assert texts((r.metric, sorted(r.labels.items()), r.ts, r.value) for r in metrics.period_min_max(spark, odd).collect()) == plain

    name, sums = "gen_ai_client_operation_duration_seconds_count", defaultdict(list)
    for r in metrics.counter_rate(spark, odd, name).collect():
        sums[r.t, r.labels.get("gen_ai_request_model", "")].append(r.rate)
    for fn, plain_fn in (("sum", sum), ("avg", np.mean)):
        got = {(r.t, r.group_labels["gen_ai_request_model"]): r.value for r in metrics.sum_rate_by_labels(spark, odd, fn=fn).collect()}
        assert got == pytest.approx({k: float(plain_fn(v)) for k, v in sums.items()})


def test_log_attributes_and_profile(spark, odd):
    labels = {"host.name": "collector-1", "env": "prod"}
    want = [(r.timestamp, r.trace_id, r.span_id, r.severity_text, r.body, sorted((labels | r.log_attributes).items())) for r in table(spark, odd, "log_records")]
    assert texts((*r[:5], sorted(r.log_attributes.items())) for r in logs.insert_log_attributes(spark, odd).collect()) == texts(want)

    for r in profile.table_profile(spark, odd).collect():
        rows = table(spark, odd, r.table_name)
        times = [x[r.time_column] for x in rows if x[r.time_column] is not None]
        seconds = {"ts_ns": 1e9}.get(r.time_column, 1)
        low, high = ((t if hasattr(t, "timestamp") else None) for t in (min(times), max(times)))
        assert (r.row_count, r.column_count) == (len(rows), len(rows[0]))
        assert (r.min_time, r.max_time) == (low, high) if low else (r.min_time.timestamp(), r.max_time.timestamp()) == pytest.approx((min(times) / seconds, max(times) / seconds), abs=1e-5)
