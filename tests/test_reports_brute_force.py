"""Game and metric reports against plain-Python versions computed from the same keyed rows."""

import math
import os
import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest

SCALES = ["sf0.01", "odd"]
REASONS = ["enemy_melee", "enemy_projectile", "fall_damage", "trap", "timeout", "boss_special"]
EPOCH = datetime(1970, 1, 1)


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def us(ts):
    return int(round((ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts).timestamp() * 1_000_000))


@pytest.mark.parametrize("scale", SCALES)
def test_slow_requests(spark, data_root, scale):
    from signalfold.plans import access

    folder = os.path.join(data_root, scale)
    server = defaultdict(list)
    for r in access.ingest_server_log(spark, folder).collect():
        if r["trace_id"] is not None and r["delay"] is not None:
            server[r["trace_id"]].append(r)
    proxy = defaultdict(list)
    for r in access.ingest_proxy_log(spark, folder).collect():
        if r["trace_id"] is not None:
            proxy[r["trace_id"]].append(r)
    want = []
    for tid in server.keys() & proxy.keys():
        s = sorted(server[tid], key=lambda r: (-r["delay"], r["timestamp"]))[0]
        p = min(proxy[tid], key=lambda r: (r["access_time"], r["client"], r["endpoint"] or "", r["status"], r["ua_platform"]))
        want.append((tid, s["delay"], s["payload_size"], s["timestamp"], p["access_time"], p["client"], p["endpoint"],
                     p["status"], p["ua_platform"]))
    want = sorted(want, key=lambda r: (-r[1], r[0]))[:10]
    got = [tuple(r) for r in access.slow_requests(spark, folder).collect()]
    assert got == want


def quantile_rule(buckets, q):
    """Interpolated quantile from (bound, cumulative count) pairs; None without +Inf or with a zero total."""
    buckets = sorted(buckets)
    if not buckets or buckets[-1][0] != math.inf:
        return None
    counts, top = [], -math.inf
    for _, c in buckets:
        top = max(top, c)
        counts.append(top)
    total = counts[-1]
    if total <= 0:
        return None
    rank = q * total
    i = next(i for i, c in enumerate(counts) if c >= rank)
    if buckets[i][0] == math.inf:
        return buckets[-2][0] if len(buckets) > 1 else None
    lower = buckets[i - 1][0] if i > 0 else 0.0
    c_lo = counts[i - 1] if i > 0 else 0.0
    if counts[i] <= c_lo:
        return lower
    return lower + (buckets[i][0] - lower) * (rank - c_lo) / (counts[i] - c_lo)
