"""JSON tables that grow with their keys, against reading every record in plain Python."""

import json
import os
from collections import defaultdict
from datetime import date

import pytest
from signalfold.sources import json_tables


def plain_records(text):
    try:
        value = json.loads(text, parse_constant=lambda c: 1 / 0)
    except (ValueError, TypeError, ZeroDivisionError):
        return []
    return [v for v in (value if isinstance(value, list) else [value]) if isinstance(v, dict)]


def plain_type(values):
    kinds = {"boolean" if isinstance(v, bool) else "bigint" if isinstance(v, int) and -(2**63) <= v < 2**63 else "double" if isinstance(v, (int, float)) else "string" for v in values}
    return "double" if kinds == {"bigint", "double"} else kinds.pop() if len(kinds) == 1 else "string"


def plain_description(rows):
    """{key: (type, first day, records, filled)} of (day, text) rows."""
    records = [(day, r) for day, text in rows for r in plain_records(text)]
    found = defaultdict(list)
    for day, record in records:
        for key, value in record.items():
            found[key].append((day, value))
    return {k: (plain_type([x for _, x in v if x is not None]), min(d for d, _ in v), len(records), sum(x is not None for _, x in v)) for k, v in found.items()}


# Made up for the test: other types on later days, repeated keys, names that differ in case or hold odd signs, text that is no JSON.
FIRST = ['{"a": 1, "b": null, "c": true, "n": {"x": [1, 2]}}', '[{"a": 2}, 5, {"d`e": "x"}]', "oops", '{"a": 3} tail', None, '{"a": 1, "a": 4}', "{}", "7"]
SECOND = ['{"a": 1.5, "A": "upper", "b": 7, "c": 1, "day": "x", "it\'s \\"q\\"": 9223372036854775808}', '{"": false}']


def test_columns_grow_and_widen(spark, tmp_path):
    path, days = str(tmp_path / "table"), (date(2026, 3, 2), date(2026, 3, 3))
    frames = [spark.createDataFrame([(d, t) for t in texts], "day date, text string") for d, texts in zip(days, (FIRST, SECOND))]
    json_tables.land_json(frames[0], path)
    before = {(f, f.stat().st_mtime_ns) for f in (tmp_path / "table").rglob("records/day=2026-03-02/**/*.parquet")}
    for _ in range(2):  # landing a day again changes nothing
        json_tables.land_json(frames[1], path)
        got = {r.column_name: tuple(r[1:]) for r in json_tables.describe_json_table(spark, path).collect()}
        assert got == plain_description([(days[0], t) for t in FIRST] + [(days[1], t) for t in SECOND])
    assert before == {(f, f.stat().st_mtime_ns) for f in (tmp_path / "table").rglob("records/day=2026-03-02/**/*.parquet")}
    rows = json_tables.read_json_table(spark, path).orderBy("day", "a").collect()
    assert [r.a for r in rows] == [None, None, 1.0, 2.0, 4.0, None, 1.5] and {r["A_2"] for r in rows} == {None, "upper"}
    assert {r.n for r in rows} == {None, '{"x":[1,2]}'} and {r.b for r in rows} == {None, 7}


def test_tables_without_records_or_keys(spark, tmp_path):
    path, days = str(tmp_path / "table"), (date(2026, 3, 2), date(2026, 3, 3), date(2026, 3, 4))
    for day, text in zip(days, ("no JSON", "{}", '{"a": 1}')):
        json_tables.land_json(spark.createDataFrame([(day, text)], "day date, text string"), path)
    assert [tuple(r) for r in json_tables.describe_json_table(spark, path).collect()] == [("a", "bigint", days[2], 2, 1)]
    assert json_tables.read_json_table(spark, str(tmp_path / "never written")).count() == 0
