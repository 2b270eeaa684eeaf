"""Exact k-means over whole-number vectors, with nearest centroids found by a progressive Walsh-Hadamard search."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Components of a vector; the transform needs a power of two.
WIDTH = 64
#: Coefficients that are known after each step of the search, from coarse to fine.
STEPS = (1, 4, 16, WIDTH)
#: Vectors that are compared with the centroids at once.
BLOCK_ROWS = 4096
#: Largest component whose distances are sure to fit in 63 bits after the transform.
LARGEST = 1 << 24


def transform_matrix(width: int = WIDTH) -> np.ndarray:
    """The Walsh-Hadamard matrix with its rows in order of their sign changes, so that coarse patterns come first."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid and the squared distance, exactly; in ties the smaller number.

    Both are transformed first: squared differences of coefficients add up to ``WIDTH`` times the squared distance, and no partial
    sum exceeds the whole. After each step the most promising centroid of a vector is measured in full, and the centroids whose partial
    sums are already larger than that drop out. Those that remain are compared on all coefficients.
    """
    matrix = transform_matrix().T
    own, others = vectors @ matrix, centroids @ matrix
    partial = np.zeros((len(own), len(others)), np.int64)
    row, centroid = (x.ravel() for x in np.indices(partial.shape))
    bound = np.full(len(own), np.iinfo(np.int64).max)
    for first, last in zip((0, *STEPS), STEPS, strict=False):
        partial[row, centroid] += ((own[row, first:last] - others[centroid, first:last]) ** 2).sum(axis=1)
        if last < WIDTH:
            best = partial.argmin(axis=1)
            bound = np.minimum(bound, ((own - others[best]) ** 2).sum(axis=1))
            gone = partial[row, centroid] > bound[row]
            partial[row[gone], centroid[gone]] = np.iinfo(np.int64).max
            row, centroid = row[~gone], centroid[~gone]
    return partial.argmin(axis=1), partial.min(axis=1) // WIDTH


def _whole_vectors(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Blocks of ids and whole-number vectors; rows without exactly :data:`WIDTH` finite components are left out."""
    for batch in batches:
        batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), WIDTH))
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            values = part.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            good = np.isfinite(values).all(axis=1)  # a null component reads as NaN
            numbers = np.floor(scale * values[good])
            if (np.abs(numbers) > LARGEST).any():
                raise ValueError(f"a component times {scale} exceeds {LARGEST}")
            yield part.column(0).filter(pa.array(good)), numbers.astype(np.int64)


def _first_centroids(vectors: DataFrame, count: int, seed: int, scale: float) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in order of the hashes."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers in _whole_vectors(batches, scale):
            yield pa.record_batch([ids, pa.array(list(numbers), pa.list_(pa.int64()))], names=["vec_id", "vector"])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.mapInArrow(keep, "vec_id long, vector array<long>").orderBy(drawn, "vector").limit(count).collect()
    return np.array([r.vector for r in rows], np.int64).reshape(-1, WIDTH)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """The centroids after one round: the floor of the mean of the vectors nearest to each."""
    names = [f"sum_{i}" for i in range(WIDTH)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, numbers in _whole_vectors(batches, scale):
            cluster, _ = nearest(numbers, centroids)
            np.add.at(total, cluster, numbers)
            count += np.bincount(cluster, minlength=len(centroids))
        yield pa.record_batch([pa.array(range(len(centroids))), pa.array(count), *map(pa.array, total.T)], names=["cluster", "n", *names])

    parts = vectors.mapInArrow(sums, ", ".join(f"{c} long" for c in ("cluster", "n", *names)))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", *names)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(*exact).where("n > 0").collect():
        moved[row.cluster] = [int(row[c]) // int(row.n) for c in names]
    return moved


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: float = 64) -> DataFrame:
    """The cluster of every vector (``vec_id``, ``embedding``) after some rounds of k-means in exact whole numbers.

    A component x counts as floor(scale * x). The first centroids are the vectors whose ids hash lowest. Each round moves every centroid to
    the floor of its vectors' mean; one without vectors stays. Returns ``vec_id, cluster``, the squared ``distance``, its sums
    over the cluster and over all vectors (``cluster_inertia``, ``inertia``), and ``centroid_sha256``, a digest of the final centroid.

    Only vectors of exactly 64 components, none null or non-finite, take part; the others have no row. Of equal distances the smaller
    cluster number wins. Repeated rows count each time, a null id is an id like others. With fewer vectors than clusters each vector
    starts a cluster, and an empty table gives an empty result. Tasks send sums for each centroid, never vectors.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    centroids = _first_centroids(vectors, clusters, seed, scale)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers in _whole_vectors(batches, scale):
            cluster, distance = nearest(numbers, centroids)
            yield pa.record_batch([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = vectors.mapInArrow(assign, schema)
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)]
    described = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 clusters of all embeddings after three rounds."""
    return clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
