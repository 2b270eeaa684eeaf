"""Rollup state: days close and leave the state, late rows reopen only their own day, stopped batches can run again."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from signalfold.streaming import flows, windows

SPANS = "span_name string, span_kind string, timestamp timestamp, duration_nano long"
START = datetime(2026, 3, 2)


def spans(spark, day, count, seed):
    source = random.Random(seed)
    rows = [(source.choice("ab"), "SPAN_KIND_SERVER", START + timedelta(days=day, seconds=source.randrange(86400)), int(10 ** source.uniform(0, 12))) for _ in range(count)]
    return spark.createDataFrame(rows, SPANS)


def files(path):
    return {(str(f), f.stat().st_mtime_ns) for f in path.rglob("*.parquet")}


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("flow", [flows.OPERATION_THROUGHPUT_30S, flows.HTTP_LATENCY_30S, flows.scope_latency_flow()], ids=lambda f: f.name)
def test_days_close_and_late_rows_reopen_them(spark, tmp_path, flow):
    scope = F.lit(flows.DEFAULT_SCOPE).alias("scope_name")
    batches = [spans(spark, day, 60, day).select("*", scope) for day in range(5)]
    batches.append(spans(spark, 1, 9, 99).unionByName(spans(spark, 4, 9, 98)).select("*", scope))  # some of it three days late
    table, top = flow.table(spark, str(tmp_path), batches[0].schema), tmp_path / flow.name
    for i, batch in enumerate(batches[:5]):
        flow.write_batch(batch, i, str(tmp_path))
    last = table.commit(spark)
    assert sorted(last.days) == [(START + timedelta(days=d)).date() for d in range(3)]
    state = spark.read.parquet(str(top / "windows" / f"part=open/version={last.turn}"))
    assert state.agg(F.min("time_window")).first()[0] >= START + timedelta(days=3)

    before = files(top / "windows")
    flow.write_batch(batches[5], 5, str(tmp_path))
    flow.write_batch(batches[5], 5, str(tmp_path))  # a retry
    changed = {f for f, _ in before ^ files(top / "windows")}
    assert {f.split("part=")[1].split("/")[0] for f in changed} == {"open", "2026-03-03"}
    everything = batches[0]
    for batch in batches[1:]:
        everything = everything.unionByName(batch)
    assert rows(flow.read(spark, str(tmp_path), everything.schema)) == rows(flow.batch(everything))


def test_stopped_batch_runs_again(spark, tmp_path, monkeypatch):
    flow, first, second = flows.OPERATION_THROUGHPUT_30S, spans(spark, 0, 50, 1), spans(spark, 3, 50, 2).unionByName(spans(spark, 0, 5, 3))
    flow.write_batch(first, 0, str(tmp_path))
    write = windows.overwrite_partitions

    def stop(*arguments):
        write(*arguments)
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(windows, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        flow.write_batch(second, 1, str(tmp_path))
    assert rows(flow.read(spark, str(tmp_path), first.schema)) == rows(flow.batch(first))  # readers still see the last finished batch
    monkeypatch.undo()
    flow.write_batch(second, 1, str(tmp_path))
    assert rows(flow.read(spark, str(tmp_path), first.schema)) == rows(flow.batch(first.unionByName(second)))


def test_rows_without_time_and_empty_batches(spark, tmp_path):
    flow, nothing = flows.OPERATION_THROUGHPUT_30S, spans(spark, 0, 0, 0)
    timeless = spans(spark, 0, 3, 1).withColumn("timestamp", F.lit(None).cast("timestamp"))
    assert flow.read(spark, str(tmp_path), nothing.schema).count() == 0
    for i, batch in enumerate([nothing, timeless, spans(spark, 5, 9, 2), nothing, timeless]):
        flow.write_batch(batch, i, str(tmp_path))
    everything = timeless.unionByName(timeless).unionByName(spans(spark, 5, 9, 2))
    assert rows(flow.read(spark, str(tmp_path), nothing.schema)) == rows(flow.batch(everything))


def test_coarser_windows_follow_changes_only(spark, tmp_path):
    from signalfold.plans.flows import rollup_sketches

    flow, root, hours = flows.HTTP_LATENCY_30S, str(tmp_path / "spans"), tmp_path / "hours"
    batches = [spans(spark, day, 40, day) for day in range(4)] + [spans(spark, 1, 5, 77)]
    table = flow.table(spark, root, batches[0].schema)

    def by_hour(stored):
        return rollup_sketches(stored, ["span_name"], 3600)

    assert table.roll_up(spark, str(hours), by_hour).count() == 0
    for i, batch in enumerate(batches[:4]):
        flow.write_batch(batch, i, root)
    assert rows(table.roll_up(spark, str(hours), by_hour)) == rows(by_hour(table.read(spark)))
    before = files(hours)
    table.roll_up(spark, str(hours), by_hour)  # nothing new
    assert files(hours) == before
    flow.write_batch(batches[4], 4, root)
    assert rows(table.roll_up(spark, str(hours), by_hour)) == rows(by_hour(table.read(spark)))
    assert {f.split("part=")[1].split("/")[0] for f, _ in before ^ files(hours) if "part=" in f} == {"open", "2026-03-03"}
