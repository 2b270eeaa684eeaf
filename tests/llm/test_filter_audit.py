"""The filter audit against applying every order of filters one document at a time."""

import collections
import itertools
import random
import re

import pytest

from signalfold.llm import filter_audit


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def plain_audit(rows, labels):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    documents = [(i, s or "", failures(t or "") | {"E": i is not None and first[t or ""] < i}) for i, t, s in rows]
    good, toxic = ({r[0] for r in labels if r[0] is not None and r[k] == 1} for k in (1, 2))
    counts, removed_by = collections.Counter(), collections.Counter()
    orders = ["".join(p) for p in itertools.permutations("ABCDE")]
    for i, part, fails in documents:
        for order in orders:
            gone = False
            for step, letter in enumerate(order, 1):
                key, here = (part, order, step), fails[letter] and not gone
                counts[key, "redundant"] += fails[letter] and gone
                counts[key, "removed"] += here
                counts[key, "good_lost"] += here and i in good
                counts[key, "toxic_lost"] += here and i in toxic
                counts[key, "unique_fails"] += fails[letter] and sum(fails.values()) == 1
                removed_by[part, letter] += here
                gone = gone or fails[letter]
                counts[key, "kept"] += not gone
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    parts = {p for _, p, _ in documents}
    return [(p, o, s, *(counts[(p, o, s), n] for n in names), removed_by[p, o[s - 1]]) for p in parts for o in orders for s in range(1, 6)]


@pytest.mark.parametrize("count", [0, 150])
def test_audit_equals_applying_filters_in_turn(spark, count):
    source = random.Random(5)
    # Made up for the test: texts that fail some of the filters, copies, nulls, blanks and characters that only look like spaces.
    texts = [None, "", " \n\t", "A", " ".join("ab"), "Été # " * 90, " ".join(map(str, range(200))), " ".join(map(str, range(199))), "x\x0by\x1cz " * 80]
    texts += [" ".join(source.choice(("w%d", "W%d", "w%d|")) % source.randint(0, source.choice((5, 900))) for _ in range(source.choice((3, 250)))) for _ in range(20)]
    rows = [(source.choice((i, i, i // 3)), source.choice(texts), source.choice(("web", "book", None, ""))) for i in range(count)]
    rows += [(None, texts[5], "web"), (None, texts[5], "web"), rows[0]] if count else []
    labels = [(i, source.choice((0, 1, None)), source.choice((0, 1))) for i in range(0, count, 2)] + [(4, 1, 0), (None, 1, 1)]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, failed int, part string")
    found = filter_audit.filter_interactions(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_audit(rows, labels))


def test_bloom_prepass_loses_no_repeat(spark):
    import hashlib

    texts = [str(i % 900) for i in range(1000)]
    table = spark.createDataFrame([(bytearray(hashlib.sha256(t.encode()).digest()), t) for t in texts], "digest binary, name string").repartition(7)
    left = [r.name for r in filter_audit.possible_repeats(table).collect()]
    assert {t for t in texts if texts.count(t) > 1} <= set(left) and len(left) < 300
