"""Hourly series against plain sums over the keyed samples, whatever the order and repetition of arrivals."""

import math
import os
from collections import defaultdict

import pytest

from signalfold.plans import metrics
from signalfold.sources import downsample


def plain_windows(samples):
    series, out = defaultdict(list), {}
    for r in samples:
        if math.isfinite(r.value):
            series[r.series_id, r.metric].append((r.ts, r.value))
    for (name, metric), points in series.items():
        hours, before = defaultdict(list), None
        for ts, value in sorted(points):
            grown = 0 if before is None else value if value < before else value - before
            hours[ts.replace(minute=0, second=0, microsecond=0)].append((value, grown))
            before = value
        for hour, own in hours.items():
            values = [v for v, _ in own]
            out[name, metric, hour] = (len(own), min(values), max(values), sum(values) / len(own), values[0], values[-1], sum(g for _, g in own))
    return out


@pytest.mark.parametrize("scale,batches", [("sf0.001", 3), ("odd", 2)])
def test_windows_equal_plain_sums(spark, data_root, tmp_path, scale, batches):
    folder, root = os.path.join(data_root, scale), str(tmp_path / "series")
    want = plain_windows(metrics.upsert_metric_points(spark, folder).collect())
    for count in (batches, 1):  # the second run lands every sample again
        got = {tuple(r[:3]): tuple(r[3:]) for r in metrics.downsampled_series(spark, folder, root=root, batches=count).collect()}
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-6) for k in want)


def test_late_sample_changes_its_day_only(spark, medium, tmp_path):
    root = str(tmp_path / "series")
    metrics.downsampled_series(spark, medium, root=root, batches=1)
    before = {(str(f), f.stat().st_mtime_ns) for f in (tmp_path / "series" / "windows").rglob("*.parquet")}
    points = spark.read.parquet(os.path.join(medium, "metric_points.parquet"))
    late = points.orderBy("ts").limit(1).persist()
    downsample.add_samples(spark, late, root, 3600)
    changed = {f for f, _ in before ^ {(str(f), f.stat().st_mtime_ns) for f in (tmp_path / "series" / "windows").rglob("*.parquet")}}
    assert changed and all(f"day={late.first().ts.date()}" in f for f in changed) and len(before) > len(changed)
