"""Property tests: random inputs, few examples each (every example runs Spark jobs)."""

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalfold.operators import sketch
from signalfold.sources.samples import series_id, upsert_points

T0 = datetime(2026, 3, 2)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

counter_steps = st.lists(
    st.tuples(st.integers(1, 40), st.integers(0, 50), st.booleans()), min_size=2, max_size=40
)


@SETTINGS
@given(values=st.lists(st.floats(0, 1e12, allow_nan=False), min_size=1, max_size=300), parts=st.integers(1, 6))
def test_sketch_merge_is_order_free(spark, values, parts):
    df = spark.createDataFrame([("g", i % parts, v) for i, v in enumerate(values)], "g string, p int, v double")
    whole = sketch.sketch_state(df, ["g"], "v").first()["sketch"]
    pieces = sketch.sketch_state(df, ["g", "p"], "v").select("g", "sketch")
    merged = sketch.to_state(sketch.collapse(sketch.from_state(pieces, ["g"]), ["g"]), ["g"]).first()["sketch"]
    assert merged == whole
    assert len(whole["buckets"]) <= 128 and whole["count"] == len(values)


@SETTINGS
@given(writes=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9), st.floats(-5, 5, allow_nan=False)),
                       min_size=1, max_size=40))
def test_upsert_is_idempotent(spark, writes):
    rows = [("m", {"k": "1"}, T0 + timedelta(seconds=t), v, T0 + timedelta(seconds=w)) for t, w, v in writes]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double, received_at timestamp")
    once = sorted(tuple(r) for r in upsert_points(df).select("ts", "value").collect())
    twice = sorted(tuple(r) for r in upsert_points(df.unionByName(df)).select("ts", "value").collect())
    assert once == twice and len(once) == len({t for t, _, _ in writes})
    # the winner of each timestamp is the latest write, then the largest value
    for ts, value in once:
        cands = [(w, v) for t, w, v in writes if T0 + timedelta(seconds=t) == ts]
        assert value == max(cands)[1]
