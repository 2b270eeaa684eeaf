"""Reports compared with the same reports written as DuckDB SQL, over the same Parquet files."""

import datetime as dt
import math
import os

import duckdb
import pytest

from signalfold.plans import edge, llm, logs, metrics, traces

TABLES = ["edge_requests", "trace_spans", "log_records", "metric_points"]

CASES = [
    (edge.edge_overview, edge.EDGE_OVERVIEW_SQL, {"p95_ms": 0.1, "error_rate": 0.01}),
    (edge.edge_requests_per_minute_by_colo, edge.EDGE_REQUESTS_PER_MINUTE_BY_COLO_SQL, {}),
    (edge.edge_error_rate_per_minute, edge.EDGE_ERROR_RATE_PER_MINUTE_SQL, {"error_rate_pct": 0.01}),
    (edge.colo_reach, edge.COLO_REACH_SQL, {}),
    (edge.route_latency, edge.ROUTE_LATENCY_SQL, {"p50_ms": 0.1, "p95_ms": 0.1, "p99_ms": 0.1}),
    (traces.trace_catalog, traces.TRACE_CATALOG_SQL, {}),
    (traces.span_overview, traces.SPAN_OVERVIEW_SQL, {}),
    (traces.top_operations, traces.TOP_OPERATIONS_SQL, {}),
    (llm.llm_model_usage, llm.LLM_MODEL_USAGE_SQL, {"avg_input": 1.0, "avg_output": 1.0, "output_input_ratio": 0.01}),
    (llm.llm_tokens_per_minute, llm.LLM_TOKENS_PER_MINUTE_SQL, {}),
    (logs.log_volume, logs.LOG_VOLUME_SQL, {}),
    (edge.edge_requests_per_minute_by_country, edge.EDGE_REQUESTS_PER_MINUTE_BY_COUNTRY_SQL, {}),
    (edge.route_p95_per_minute, edge.ROUTE_P95_PER_MINUTE_SQL, {"p95_ms": 0.1}),
    (edge.slowest_routes, edge.SLOWEST_ROUTES_SQL, {"avg_ms": 0.1, "p95_ms": 0.1, "max_ms": 0.1}),
    (edge.country_traffic, edge.COUNTRY_TRAFFIC_SQL, {"avg_latency_ms": 0.1}),
    (traces.slowest_spans, traces.SLOWEST_SPANS_SQL, {}),
    (traces.span_volume_per_window, traces.SPAN_VOLUME_PER_WINDOW_SQL, {}),
    (llm.recent_llm_spans, llm.RECENT_LLM_SPANS_SQL, {"duration_ms": 1.0}),
    (llm.llm_avg_latency_per_minute, llm.LLM_AVG_LATENCY_PER_MINUTE_SQL, {}),
    (logs.log_explorer, logs.LOG_EXPLORER_SQL, {}),
    (traces.find_traces, traces.FIND_TRACES_SQL, {}),
    (llm.llm_totals, llm.LLM_TOTALS_SQL, {"cost_usd": 0.0001, "tokens_per_second": 0.1}),
    (llm.finish_reason_counts, llm.FINISH_REASON_COUNTS_SQL, {}),
    (traces.trace_waterfall, traces.TRACE_WATERFALL_SQL, {}),
    (metrics.upsert_metric_points, metrics.UPSERT_METRIC_POINTS_SQL, {}),
    (metrics.label_values, metrics.LABEL_VALUES_SQL, {}),
    (metrics.reduce_series, metrics.REDUCE_SERIES_SQL, {}),
    (metrics.top_endpoints_by_count, metrics.TOP_ENDPOINTS_BY_COUNT_SQL, {}),
]


def normalise(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def same(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(tol, 1e-9 * max(abs(a), abs(b)))
    return a == b


def key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else "") for x in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,tolerances", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_twin(spark, data_root, scale, query, sql, tolerances):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    expected_rel = con.execute(sql)
    names = [d[0] for d in expected_rel.description]
    expected = [tuple(normalise(v) for v in r) for r in expected_rel.fetchall()]
    got_df = query(spark, folder)
    assert got_df.columns == names
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected)
    got.sort(key=key)
    expected.sort(key=key)
    tol = [tolerances.get(n, 0.0) for n in names]
    for g, e in zip(got, expected):
        assert all(same(a, b, t) for a, b, t in zip(g, e, tol)), (g, e)


def test_route_latency_approx_rank_error(spark, data_root):
    from collections import defaultdict

    folder = os.path.join(data_root, "sf0.01")
    values = defaultdict(list)
    for r in edge.shape_edge_events(spark, folder).select("path_group", "latency_ms").collect():
        values[r["path_group"]].append(r["latency_ms"])
    rows = edge.route_latency_approx(spark, folder).collect()
    assert len(rows) == len(values)
    for r in rows:
        vs = sorted(values[r["path_group"]])
        n = len(vs)
        assert r["requests"] == n
        for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            v = r[name]
            assert v in vs
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
