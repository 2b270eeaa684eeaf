"""Ingest jobs store what they return: a repeated batch changes nothing, a new one adds to the table, and rejects are kept."""

import os

import pytest

from signalfold.plans import access, edge, flights, hosts, ingest, keys, metrics

BATCHED = {
    ingest.ingest_proxy_log: access.ingest_proxy_log,
    ingest.ingest_server_log: access.ingest_server_log,
    ingest.ingest_topic_log: access.ingest_topic_log,
    ingest.ingest_common_log: access.ingest_common_log,
    ingest.ingest_bulk_log: access.ingest_bulk_log,
    ingest.ingest_json_logs: access.ingest_json_logs,
    ingest.merge_access_sources: access.merge_access_sources,
    ingest.import_line_protocol: hosts.import_line_protocol,
    ingest.points_to_samples: hosts.points_to_samples,
    ingest.key_chords: keys.key_chords,
}
MERGED = {
    ingest.upsert_metric_points: metrics.upsert_metric_points,
    ingest.ingest_flight_states: flights.ingest_flight_states,
    ingest.shape_edge_events: edge.shape_edge_events,
}


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", BATCHED, ids=lambda f: f.__name__)
def test_batches_add_up(spark, odd, tmp_path, job):
    want = rows(BATCHED[job](spark, odd))
    for batch in (0, 0, 1):
        stored = job(spark, odd, root=str(tmp_path), batch=batch)
        assert stored.columns == BATCHED[job](spark, odd).columns and rows(stored) == sorted(want * (batch + 1))


@pytest.mark.parametrize("job", MERGED, ids=lambda f: f.__name__)
def test_merged_tables_stay_the_same(spark, odd, tmp_path, job):
    for _ in range(2):
        stored = job(spark, odd, root=str(tmp_path))
        assert rows(stored) == rows(MERGED[job](spark, odd).select(*stored.columns))


def test_rejects_and_raw_lines(spark, odd, tmp_path):
    ingest.ingest_common_log(spark, odd, root=str(tmp_path))
    lines = [r.line for r in access.access_lines(spark, odd).where("source = 'apache-access'").select("line").collect()]
    assert sorted(r.message for r in spark.read.parquet(str(tmp_path / "raw_common_log")).collect()) == sorted(lines)
    rejects = ingest.rejected_lines(spark, str(tmp_path), "common_log").collect()
    assert rejects and len(rejects) + access.ingest_common_log(spark, odd).count() == len(lines) and all(r.reject_reason for r in rejects)


def test_exported_lines_are_text_files(spark, odd, tmp_path):
    lines = ingest.export_edge_line_protocol(spark, odd, root=str(tmp_path))
    written = [line for f in os.listdir(tmp_path / "lines") if f.endswith(".txt") for line in open(tmp_path / "lines" / f, encoding="utf-8", newline="\n").read().split("\n")[:-1]]
    assert sorted(written) == sorted(r.line for r in lines.collect())


def test_jobs_on_empty_tables(spark, odd, tmp_path):
    for table in ("access_lines", "metric_points", "flight_states", "edge_requests"):
        spark.read.parquet(os.path.join(odd, f"{table}.parquet")).where("false").write.parquet(str(tmp_path / f"{table}.parquet"))
    jobs = [ingest.ingest_proxy_log, ingest.ingest_common_log, ingest.upsert_metric_points, ingest.ingest_flight_states, ingest.shape_edge_events]
    assert [job(spark, str(tmp_path)).count() for job in jobs] == [0] * 5
