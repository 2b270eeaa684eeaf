"""Removal of repeated passages against counting every run of words."""

import collections
import hashlib
import random
import re

import pytest

from signalfold.llm import passages


def plain_cut(texts, length):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = collections.Counter(tuple(w[i : i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for words in split:
        gone = {i + j for i in range(len(words) - length + 1) if runs[tuple(words[i : i + length])] > 1 for j in range(length)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def texts_with_copies(length, source):
    """Made up for the test: copies, near copies, shared and self-repeating passages, nulls, blanks, odd white space, a long text."""

    def prose(n):
        return [source.choice(("a", "b", "é", "Ab", "ab", "x\x1cy", "　")) + str(source.randint(0, 40)) for _ in range(n)]

    passage = prose(length + 3)
    texts = [None, "", " \n\t ", "one", " ".join(passage[:length]), " ".join(passage[: length - 1]), " ".join(passage).upper(), "a " * 5 * length, "b " * length]
    for _ in range(30):
        near = prose(2 * length)
        near[source.randint(0, length)] = "changed"
        parts = [prose(source.randint(0, length)), passage[source.randint(0, 4) :], source.choice((near, prose(3))), prose(source.randint(0, 9))]
        texts += [source.choice((" ", "\n", " \x0b\t"))[:1].join(sum(parts, []))] * source.choice((1, 1, 2))
    texts.append(" ".join(prose(40_000) + passage + passage))
    return texts


@pytest.mark.parametrize("length", [1, 2, 7, 35])
def test_cut_equals_counting_all_runs(spark, documents, length):
    texts = texts_with_copies(length, random.Random(length))
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.without_passages(documents(texts), length).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_cut(texts, length)


def test_repeated_rows_and_empty_tables(spark, documents):
    text = " ".join(map(str, range(50)))
    table = documents([text, "alone"])
    rows = passages.without_passages(table.union(table)).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept) for r in rows) == [(0, 50, "")] * 2 + [(1, 0, "alone")] * 2
    assert passages.without_passages(documents([text]).where("false")).collect() == []


def test_query_digests(spark, tmp_path, documents):
    texts = texts_with_copies(35, random.Random(1))
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, passages.documents_without_passages(spark, str(tmp_path)).collect()))
    assert found == [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in enumerate(plain_cut(texts, 35))]
