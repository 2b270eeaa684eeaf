"""Landed logs and measurement tables: nothing is lost between accepted and quarantined rows, and tables read back as written."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from signalfold.plans import hosts


def test_measurement_tables_equal_the_points(spark, odd):
    want = defaultdict(lambda: [0, set(), []])
    points = defaultdict(set)
    for p in hosts.import_line_protocol(spark, odd).collect():
        point = (json.dumps(p["tags"], sort_keys=True), p["ts"])
        if point not in points[p["measurement"]]:
            points[p["measurement"]].add(point)
            for tag in p["tags"]:
                want[p["measurement"], "tag", tag][0] += 1
        row = want[p["measurement"], "field", p["field"]]
        row[0] += 1
        row[1].add(p["field_type"])
        row[2].append(p["value_long"] if p["field_type"] == "integer" else p["value_double"])
    types = {("integer",): "bigint", ("float",): "double", ("float", "integer"): "double", ("boolean",): "boolean"}
    got = {tuple(r[:3]): tuple(r[3:]) for r in hosts.import_measurement_tables(spark, odd).collect()}
    expected = {(m, "time", "ts"): ("timestamp", len(p), len(p), None, None) for m, p in points.items()}
    for (m, role, name), (filled, kinds, values) in want.items():
        kind = types.get(tuple(sorted(kinds)), "string")
        numbers = [float(v) for v in values] if kind in ("bigint", "double") else [None]
        expected[m, role, name] = (kind, len(points[m]), filled, min(numbers), max(numbers))
    assert got == expected


def test_measurement_names_that_clash(spark, tmp_path):
    # made-up lines: a tag and a field of one name, names that differ in case, mixed types, special characters
    lines = ['m,a=1 a=1i,A=2.5,s="x\\"y" 1000', 'm,a=2 a=2,A=3i,s=t 2000', 'm.x\\ y,q`=1 b=true 1000', "M v=1i 1000"]
    rows = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_no long, file_name string, line string")
    rows.withColumn("received_at", F.current_timestamp()).write.parquet(str(tmp_path / "data" / "lp_lines.parquet"))
    got = {tuple(r) for r in hosts.import_measurement_tables(spark, str(tmp_path / "data"), str(tmp_path / "out")).collect()}
    assert got == {
        ("m", "time", "ts", "timestamp", 2, 2, None, None), ("m", "tag", "a", "string", 2, 2, None, None),
        ("m", "field", "a", "double", 2, 2, 1.0, 2.0), ("m", "field", "A", "double", 2, 2, 2.5, 3.0), ("m", "field", "s", "string", 2, 2, None, None),
        ("m.x y", "time", "ts", "timestamp", 1, 1, None, None), ("m.x y", "tag", "q`", "string", 1, 1, None, None),
        ("m.x y", "field", "b", "boolean", 1, 1, None, None),
        ("M", "time", "ts", "timestamp", 1, 1, None, None), ("M", "field", "v", "bigint", 1, 1, 1.0, 1.0)}
