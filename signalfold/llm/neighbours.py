"""Exact nearest vectors by inner product, found with a uniform threshold in three phases."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that are scored against the queries at once.
BLOCK_ROWS = 2048
#: Queries whose local lists travel together in one row.
QUERY_GROUP = 256


def _matrix(ids: pa.Array, vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number components; rows with a null, an empty or a non-finite vector are left out."""
    rows = [
        (i, np.floor(scale * np.asarray(v, np.float64)))
        for i, v in zip(ids.to_pylist(), vectors.to_pylist(), strict=True)
        if i is not None and v and None not in v and np.isfinite(v).all()
    ]
    width = max((len(v) for _, v in rows), default=0)
    matrix = np.zeros((len(rows), width))
    for at, (_, v) in enumerate(rows):
        matrix[at, : len(v)] = v
    return np.array([i for i, _ in rows], np.int64), matrix


def _blocks(batches: Iterator[pa.RecordBatch], scale: float, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of vectors in order of their ids, brought to the queries' width."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            ids, matrix = _matrix(part.column(0), part.column(1), scale)
            if len(ids):
                order = np.argsort(ids, kind="stable")
                matrix = np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))[order, :width]
                yield ids[order], matrix


def _better(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best entries: high scores first, smaller ids among equal scores."""
    return np.lexsort((ids, -scores))[:count]


def _best_columns(scores: np.ndarray, count: int) -> np.ndarray:
    """For each row the columns of its ``count`` highest scores; of equal scores the earlier column."""
    size = scores.shape[1]
    if size <= count:
        return np.broadcast_to(np.arange(size), scores.shape)
    ranked = scores * size + (size - 1 - np.arange(size))
    return np.argpartition(ranked, size - count, axis=1)[:, size - count :]


def _scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Inner products; a query's own row gets none."""
    scores = queries @ matrix.T
    own = np.searchsorted(ids, query_ids)
    at = np.flatnonzero(ids[np.minimum(own, len(ids) - 1)] == query_ids)
    for row in at:
        scores[row, own[row] : np.searchsorted(ids, query_ids[row], "right")] = -np.inf
    return scores


def _cutoffs(vectors: DataFrame, sent: Broadcast, k: int, share: int, scale: float) -> pa.Table:
    """For each query (``query``) the k-th best ``score`` and ``id`` of all partitions' lists of ``share`` entries; without k entries, -inf."""
    groups = range(0, len(sent.value[0]), QUERY_GROUP)

    def local_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own = sent.value
        best_scores = np.full((len(own_ids), share), -np.inf)
        best_ids = np.full((len(own_ids), share), np.iinfo(np.int64).max)
        for ids, matrix in _blocks(batches, scale, own.shape[1]):
            for at in groups:
                rows = slice(at, at + QUERY_GROUP)
                scores = _scores(own_ids[rows], own[rows], ids, matrix)
                columns = _best_columns(scores, share)
                both = np.hstack([best_scores[rows], np.take_along_axis(scores, columns, 1)])
                both_ids = np.hstack([best_ids[rows], ids[columns]])
                order = np.lexsort((both_ids, -both), axis=1)[:, :share]
                best_scores[rows] = np.take_along_axis(both, order, 1)
                best_ids[rows] = np.take_along_axis(both_ids, order, 1)
        yield pa.record_batch(
            [
                pa.array(list(groups), pa.int64()),
                pa.array([best_scores[at : at + QUERY_GROUP].tobytes() for at in groups], pa.binary()),
                pa.array([best_ids[at : at + QUERY_GROUP].tobytes() for at in groups], pa.binary()),
            ],
            names=["at", "scores", "ids"],
        )

    def cutoffs(group: pa.Table) -> pa.Table:
        scores = np.hstack([np.frombuffer(x, np.float64).reshape(-1, share) for x in group["scores"].to_pylist()])
        ids = np.hstack([np.frombuffer(x, np.int64).reshape(-1, share) for x in group["ids"].to_pylist()])
        last = np.full(len(scores), -np.inf), np.full(len(scores), np.iinfo(np.int64).max)
        for row in range(len(scores) if scores.shape[1] >= k else 0):
            at = _better(scores[row], ids[row], k)[-1]
            last[0][row], last[1][row] = scores[row, at], ids[row, at]
        at = group["at"][0].as_py()
        return pa.table({"query": pa.array(range(at, at + len(scores)), pa.int64()), "score": last[0], "id": last[1]})

    return (
        vectors.mapInArrow(local_lists, "at long, scores binary, ids binary")
        .groupBy("at")
        .applyInArrow(cutoffs, "query long, score double, id long")
        .toArrow()
        .sort_by("query")
    )


def _one_pass(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, scale: float) -> DataFrame:
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast((query_ids, queries))
    groups = range(0, len(query_ids), QUERY_GROUP)
    share = min(k, -(-4 * k // max(1, vectors.rdd.getNumPartitions())))
    found = _cutoffs(vectors, sent, k, share, scale)
    if share < k and not np.isfinite(found["score"].to_numpy()).all():  # most vectors lie in a few partitions
        found = _cutoffs(vectors, sent, k, k, scale)
    safe = spark.sparkContext.broadcast((found["score"].to_numpy(), found["id"].to_numpy()))

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own = sent.value
        least, least_id = safe.value
        for ids, matrix in _blocks(batches, scale, own.shape[1]):
            for at in groups:
                rows = slice(at, at + QUERY_GROUP)
                scores = _scores(own_ids[rows], own[rows], ids, matrix)
                bound, bound_id = least[rows, None], least_id[rows, None]
                enough = (scores > bound) | ((scores == bound) & (ids <= bound_id))
                query, column = np.nonzero(enough & np.isfinite(scores))
                exact = np.einsum("ij,ij->i", own[at + query].astype(np.int64), matrix[column].astype(np.int64))
                yield pa.record_batch(
                    [pa.array(at + query), pa.array(own_ids[at + query]), pa.array(ids[column]), pa.array(exact)],
                    names=["query", "query_id", "vec_id", "score"],
                )

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        vectors.mapInArrow(sufficient, "query long, query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64, queries_per_pass: int = 32768
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both inputs hold ``vec_id`` and ``embedding``; a component x counts as floor(scale * x). First every
    partition reports a short list of its best entries for each query. The k-th best of all lists is a
    cutoff that no true neighbour can miss. With it, each partition sends only the entries that reach it,
    and these are scored again in whole numbers and ranked. Partitions never send all scores.

    Queries go to the executors in passes of about ``queries_per_pass``, so a broadcast stays small for
    any number of queries. Rows with a null id, or a null, empty or non-finite vector take no part. A
    query is never its own neighbour, nor are other rows with its id. Missing last components count as
    0; a query that is repeated is answered each time. Scores must fit in 53 bits.
    """
    vectors, queries = vectors.select("vec_id", "embedding"), queries.select("vec_id", "embedding")
    passes = max(1, -(-queries.count() // queries_per_pass))
    results = []
    for i in range(passes):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow()
        ids, matrix = _matrix(part["vec_id"], part["embedding"], scale)
        if len(ids):
            results.append(_one_pass(vectors, ids, matrix, k, scale))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionAll, results)


def every_twentieth_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_by_inner_product(vectors, vectors.where(F.col("vec_id") % 20 == 0))
