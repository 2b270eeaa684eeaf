"""Quality scores of documents: ridge regression on random Fourier features of text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.folds import held_out, labelled
from signalfold.llm.words import Words, WordReader, joined_hashes, sliced_words, white_space

STATISTICS = (
    "bytes", "words", "word_length", "word_length_spread", "upper", "digits", "lines", "stops", "symbols", "non_ascii",
    "distinct_words", "distinct_triples", "capital_words", "symbol_words", "longest_word",
)
#: Steps of raw scores in which the calibration counts labels.
SCORE_STEPS = 200


def _class_tables() -> dict[str, np.ndarray]:
    """Byte tables of the characters that are counted."""
    code = np.arange(256)
    upper, digit = (code >= 65) & (code <= 90), (code >= 48) & (code <= 57)
    stop = np.isin(code, [ord(c) for c in ".,;:?'"])
    letter = upper | ((code >= 97) & (code <= 122)) | (code >= 128)
    symbol = (code > 32) & ~letter & ~digit & ~stop
    return {"upper": upper, "digits": digit, "lines": code == 10, "stops": stop, "symbols": symbol, "non_ascii": code >= 192}


def _distinct(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """How many different hashes each text has."""
    seen = np.unique(hashes >> np.uint64(20) | rows.astype(np.uint64) << np.uint64(44))
    return np.bincount((seen >> np.uint64(44)).astype(np.int64), minlength=count)


def text_statistics(data: np.ndarray, words: Words, tables: dict[str, np.ndarray]) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text: logarithms of its size, and means and shares."""
    count = len(words.rows) - 1
    sizes = np.diff(words.rows)
    row = np.repeat(np.arange(count), sizes)
    length = (words.ends - words.starts).astype(float)
    n = np.maximum(sizes, 1)
    own = {k: np.concatenate([[0], np.cumsum(table[data])]) for k, table in tables.items()}
    in_words = {k: np.bincount(row, (c[words.ends] - c[words.starts]), count) for k, c in own.items() if k != "lines"}
    letters = np.maximum(np.bincount(row, length, count), 1)
    mean = letters / n
    spread = np.sqrt(np.maximum(np.bincount(row, length**2, count) / n - mean**2, 0))
    triples = joined_hashes(words.hashes, 3)
    inside = row[: len(triples)] == row[2:] if len(triples) else np.zeros(0, bool)
    between = own["lines"][words.starts[1:]] - own["lines"][words.ends[:-1]]
    breaks = np.bincount(row[1:], between * (row[1:] == row[:-1]), count)
    first_upper = tables["upper"][data[words.starts]]
    symbolic = own["symbols"][words.ends] > own["symbols"][words.starts]
    longest = np.zeros(count)
    np.maximum.at(longest, row, length)
    columns = [
        np.log1p(letters), np.log1p(sizes), np.log1p(mean), np.log1p(spread),
        *(in_words[k] / letters for k in ("upper", "digits")), breaks / n,
        *(in_words[k] / letters for k in ("stops", "symbols", "non_ascii")),
        _distinct(words.hashes, row, count) / n,
        _distinct(triples[inside], row[: len(triples)][inside], count) / np.maximum(sizes - 2, 1),
        np.bincount(row, first_upper, count) / n, np.bincount(row, symbolic, count) / n, np.log1p(longest),
    ]
    return np.stack(columns, axis=1)


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each whole text, an array of doubles; null is an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, tables = WordReader(white_space()), _class_tables()
        for batch in batches:
            for first, last, data, words in sliced_words(reader, batch.column(1)):
                found = text_statistics(data, words, tables)
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(STATISTICS), dtype=np.int32), found.ravel())
                yield pa.record_batch([batch.column(0).slice(first, last - first), lists], names=["doc_id", "statistics"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, statistics array<double>")


class FourierRidge:
    """A ridge regression in random Fourier features, which stand in for a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int, width: float):
        random = np.random.default_rng(7)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.waves = random.normal(0, 1 / width, (len(mean), features))
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def fit(self, learnt: DataFrame, penalty: float) -> None:
        """Solves the normal equations, whose terms Spark sums over the partitions of ``learnt``."""
        size = len(self.weights)
        upper = np.triu_indices(size + 1)

        def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size + 1))
            for batch in batches:
                x = np.hstack([self.features(_matrix(batch.column(0))), batch.column(1).to_numpy()[:, None]])
                total += x.T @ x
            yield pa.record_batch([pa.array(range(len(upper[0])), pa.int32()), pa.array(total[upper])], names=["cell", "value"])

        sums = learnt.select("statistics", "label").mapInArrow(terms, "cell int, value double")
        found = sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros((size + 1, size + 1))
        at = found["cell"].to_numpy()
        total[upper[0][at], upper[1][at]] = found["value"].to_numpy()
        total = np.triu(total) + np.triu(total, 1).T
        self.weights = np.linalg.solve(total[:-1, :-1] + penalty * np.eye(size), total[:-1, -1])

    def raw(self, column: pa.Array) -> np.ndarray:
        return np.clip(self.features(_matrix(column)) @ self.weights, -0.5, 1.5)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(STATISTICS))


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The non-decreasing shares nearest to positives / counts, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for n, p in zip(counts, positives, strict=True):
        pools.append([n, p, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(size), p / n) for n, p, size in pools])


def quality_scores(
    documents: DataFrame, labels: DataFrame, is_held_out: Column, features: int = 96, width: float = 3.0, penalty: float = 1e-2
) -> DataFrame:
    """A quality score from 0 to 1 for every document, learnt from ``labels`` (``doc_id``, ``label`` 0 or 1).

    Only statistics of the whole text enter a score. Labels of documents for which ``is_held_out`` is true are
    not used. Every other labelled row counts in the fit and in the isotonic calibration, which turns raw
    scores into shares of good documents. Without any usable label every score is 0.5. Empty and null texts
    are scored like others; a repeated document is scored each time.
    """
    known = with_statistics(documents).withColumn("held_out", is_held_out).checkpoint()
    learnt = known.where(~F.col("held_out")).join(labels, "doc_id").select("statistics", "label")
    n = len(STATISTICS)
    moments = [f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(n)]
    row = learnt.agg(F.count("*"), *moments).first()
    score = F.lit(0.5)
    if row[0]:
        model = FourierRidge(np.array(row[1 : n + 1]), np.array(row[n + 1 :]), features, width)
        model.fit(learnt, penalty * row[0] ** 0.5)

        @F.pandas_udf("double")
        def raw(statistics: pd.Series) -> pd.Series:
            return pd.Series(model.raw(pa.array(statistics)))

        step = F.floor((raw("statistics") + 0.5) * (SCORE_STEPS / 2)).cast("int")
        bins = learnt.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum("label").alias("good")).toArrow()
        counts, good = np.full(SCORE_STEPS + 1, 1e-3), np.full(SCORE_STEPS + 1, 1e-3 * 0.5)
        counts[bins["step"].to_numpy()] += bins["n"].to_numpy()
        good[bins["step"].to_numpy()] += bins["good"].to_numpy()
        shares = isotonic(counts, good)
        # a small slope keeps the order of documents whose steps share a level
        levels = np.clip(shares + np.linspace(-1e-6, 1e-6, len(shares)), 0, 1)
        score = F.array(*(F.lit(float(x)) for x in levels))[step]
    return known.select("doc_id", "held_out", score.alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a quarter of them is held out from learning."""
    labels = labelled(spark.read.parquet(f"{data_dir}/labels.parquet"), "quality")
    scores = quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), labels, held_out(4, 2))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
