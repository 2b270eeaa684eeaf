"""The word index of stored logs against plain scans, and which files a search opens."""

import os
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from signalfold.plans import logs
from signalfold.sources import term_index


def plain_terms(text):
    return set("".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text).split())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_equals_full_scan(spark, data_root, scale):
    folder, want = os.path.join(data_root, scale), defaultdict(list)
    for source, (text, time) in logs.LOG_TEXTS.items():
        for at, body in spark.read.parquet(os.path.join(folder, f"{source}.parquet")).select(time, text).collect():
            for term in plain_terms(body or ""):
                want[source, at.date(), term].append(at)
    got = {(r.source, r.day, r.term): (r.records, r.first_seen, r.last_seen) for r in logs.log_term_index(spark, folder).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_search_opens_only_matching_files(spark, tmp_path):
    root, start = str(tmp_path), datetime(2026, 3, 2)
    texts = [f"GET /query/id{i}-x Größe=٣{i % 7}" for i in range(600)]  # made up for the test
    rows = [("web", start + timedelta(minutes=10 * i), t) for i, t in enumerate(texts)] + [("web", start, None), ("app", start, "id5 alone")]
    frame = spark.createDataFrame(rows, "source string, time timestamp, text string")
    term_index.store_logs(frame.where("time < '2026-03-04'"), root, 0, rows_per_file=40)
    first = {(f, f.stat().st_mtime_ns) for f in tmp_path.rglob("*.parquet")}
    for _ in range(2):  # a repeated batch replaces itself
        term_index.store_logs(frame.where("time >= '2026-03-04'"), root, 1, rows_per_file=40)
    assert first <= {(f, f.stat().st_mtime_ns) for f in tmp_path.rglob("*.parquet")}

    everything = len(spark.read.parquet(f"{root}/logs").inputFiles())
    for wanted, files in ((["id5"], 2), (["id5", "GET"], 1), (["id500", "Größe"], 1), (["٣3", "GET"], None), (["id"], 0), (["get"], 0)):
        found = term_index.find_logs(spark, root, wanted)
        assert sorted(r.text for r in found.collect()) == sorted(t for *_, t in rows if t and set(wanted) <= plain_terms(t))
        if files:
            assert len(found.inputFiles()) == files < everything
    late = term_index.find_logs(spark, root, ["GET"], start=datetime(2026, 3, 5), end=datetime(2026, 3, 5, 12))
    assert late.count() == 73 and len(late.inputFiles()) < everything / 3
