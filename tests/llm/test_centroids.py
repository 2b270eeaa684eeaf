"""Exact clustering of vectors against a plain version with Python's whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from signalfold.llm import centroids


def plain_clusters(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and None not in v and all(map(math.isfinite, v))]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:clusters]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in kept:
            members[place(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    placed = [(i, *place(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, k, d in placed if k == c) for c in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, k, d, inertia[k], sum(inertia), digest[k]) for i, k, d in placed]


def test_transform_keeps_distances():
    matrix = centroids.transform_matrix()
    assert (matrix @ matrix.T == 64 * np.eye(64)).all() and (np.diff(matrix, axis=1) != 0).sum(axis=1).tolist() == list(range(64))


def test_search_equals_full_comparison():
    generator = np.random.default_rng(3)
    vectors, centres = generator.integers(-3, 3, (500, 64)), generator.integers(-3, 3, (9, 64))
    centres[5], vectors[7] = centres[2], centres[2]  # ties, and a distance of zero
    full = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    cluster, distance = centroids.nearest(vectors, centres)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


@pytest.mark.parametrize("count", [0, 5, 300])
def test_clusters_equal_plain_version(spark, count):
    source = random.Random(count)
    vectors = [[source.choice((-1, 0, 2)) + source.gauss(0, 0.2) for _ in range(64)] for _ in range(count)]
    rows = [(i, v) for i, v in enumerate(vectors)]
    if count:  # odd rows: nulls, other lengths, non-finite components, copies
        odd = [None, [], [0.5] * 63, [0.5] * 65, [None, *[0.5] * 63], [math.nan, *[0.5] * 63], [math.inf, *[0.5] * 63]]
        rows += [(1000 + i, v) for i, v in enumerate(odd)] + [rows[0], (None, vectors[1]), (2000, [0.0] * 64), (2001, [0.0] * 64)]
    table = spark.createDataFrame([(i, v, "x", i) for i, v in rows], "vec_id long, embedding array<double>, cluster string, distance long")
    found = [tuple(r) for r in centroids.clustered(table).collect()]
    assert sorted(found, key=str) == sorted(plain_clusters(rows), key=str)
