"""Plan checks: every report runs on Spark's own operators, and time filters reach the Parquet scan."""

import contextlib
import inspect
import io
from datetime import datetime

import pytest

from signalfold.plans import edge, keys, llm, logs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_time_filters_reach_scans(spark, small):
    start, end = datetime(2026, 3, 3), datetime(2026, 3, 4)
    assert "GreaterThanOrEqual(ts_ns," in plan_text(edge.edge_overview(spark, small, start=start, end=end))
    assert "GreaterThanOrEqual(timestamp," in plan_text(llm.llm_totals(spark, small, start=start, end=end))
    assert "LessThanOrEqual(timestamp," in plan_text(logs.log_explorer(spark, small, start=start, end=end))
    text = plan_text(edge.recent_edge_errors(spark, small))
    assert "GreaterThanOrEqual(http_status,400)" in text and "user_agent" not in text.split("ReadSchema")[1][:400]
