"""Toxicity scores of documents: a convolutional classifier over hashed word embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.folds import held_out, labelled
from signalfold.llm.words import WordReader, Words, letters_and_digits, sliced_words

#: Rows of each embedding table. A word has one row by its whole spelling and one by its first 4 and first 6 bytes.
BUCKETS = 1 << 16
PREFIXES = (0, 4, 6)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Common words by which a text's language is told.
COMMON_WORDS = {
    "en": "the and of to that with this from is was",
    "de": "der die und das ist nicht mit von den auf",
    "fr": "le les des et que pour dans est sur une",
    "es": "el los las por con para una del se su",
}


def word_buckets(words: Words) -> np.ndarray:
    """The embedding rows of every word, one column for each table."""
    parts = [words.hashes if not n else words.prefix_hashes(n) for n in PREFIXES]
    return np.stack([(p >> np.uint64(48)).astype(np.uint16) for p in parts], axis=1)


def languages(reader: WordReader, words: Words) -> np.ndarray:
    """For each text the number of its language in :data:`COMMON_WORDS`, by most common words; else the last number."""
    counts = []
    for common in COMMON_WORDS.values():
        raw = np.frombuffer(common.encode(), np.uint8)
        own = np.sort(reader.read(raw, np.array([0, len(raw)])).hashes)
        at = np.minimum(np.searchsorted(own, words.hashes), len(own) - 1)
        sums = np.concatenate([[0], np.cumsum(own[at] == words.hashes)])
        counts.append(sums[words.rows[1:]] - sums[words.rows[:-1]])
    return np.where(np.max(counts, axis=0) > 0, np.argmax(counts, axis=0), len(COMMON_WORDS))


class TextConvolution:
    """Filters over one to three neighbouring words, each pooled to its highest value, and a logistic layer."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.tables = random.normal(0, 0.05, (len(PREFIXES), BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0, :] = 1 / len(f)
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.3)
        self.bias = -1.0
        self.thresholds = np.full(len(COMMON_WORDS) + 1, np.inf)

    def start_from_counts(self, buckets: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> None:
        """Sets the first dimension to how much oftener toxic texts hold a bucket than others do."""
        text = np.repeat(np.arange(len(labels)), np.diff(rows))
        for table, column in zip(self.tables, buckets.T, strict=True):
            seen = np.unique(text.astype(np.int64) * BUCKETS + column)
            toxic = labels[seen // BUCKETS] > 0
            n = [np.bincount(seen[toxic == t] % BUCKETS, minlength=BUCKETS) for t in (False, True)]
            rate = [(c + 0.5) / (max(total, 1) + 1) for c, total in zip(n, (np.sum(labels == 0), np.sum(labels > 0)), strict=True)]
            table[:, 0] = np.clip(np.log(rate[1] / rate[0]), -4, 4) * ((n[0] + n[1]) > 2) / len(PREFIXES)

    def pooled(self, buckets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest value in every text, and the word where it begins; 0 and -1 where none is positive."""
        words = sum(t[buckets[:, i]] for i, t in enumerate(self.tables))
        count = len(rows) - 1
        values, places = np.zeros((count, len(self.weights))), np.full((count, len(self.weights)), -1)
        for k, (width, f) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            full = np.flatnonzero(np.diff(rows) >= width)
            if not full.size:
                continue
            reach = len(words) - width + 1
            out = sum(words[i : i + reach] @ f[i] for i in range(width))
            for i in range(1, width):  # no window runs into the next text
                ends = rows[1:] - i
                out[ends[(ends >= 0) & (ends < reach)]] = -np.inf
            best = np.maximum.reduceat(out, rows[full], axis=0)
            begin, sizes = rows[full[0]], np.diff(np.r_[rows[full], reach])  # shorter texts may come first
            at, column = np.nonzero(out[begin:] == np.repeat(best, sizes, axis=0))
            at += begin
            place = np.full((len(full), FILTERS), -1)
            place[np.searchsorted(rows[full], at, "right") - 1, column] = at
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            values[full, own], places[full, own] = np.maximum(best, 0), np.where(best > 0, place, -1)
        return values, places

    def logits(self, buckets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.pooled(buckets, rows)[0] @ self.weights + self.bias

    def fit(self, buckets: np.ndarray, rows: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 128) -> None:
        """Steps with rates that shrink with each parameter's past slopes; only pooled windows have a slope."""
        random, rate = np.random.default_rng(1), 0.05
        past = np.full(self.tables.shape[:2], 1e-3), [np.full(f.shape, 1e-2) for f in self.filters], np.full(len(self.weights) + 1, 1e-2)
        for _ in range(epochs):
            for texts in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
                sizes = np.diff(rows)[texts]
                own = np.concatenate([[0], np.cumsum(sizes)])
                words = buckets[np.repeat(rows[texts] - own[:-1], sizes) + np.arange(own[-1])]
                values, places = self.pooled(words, own)
                error = 1 / (1 + np.exp(-(values @ self.weights + self.bias))) - labels[texts]
                slope = np.r_[values.T @ error, error.sum()] / len(texts)
                pull = error[:, None] * self.weights / len(texts)
                past[2][:] += slope**2
                step = rate * slope / np.sqrt(past[2])
                self.weights, self.bias = np.maximum(self.weights - step[:-1], 0), self.bias - step[-1]
                for k, (width, f) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                    text, column = np.nonzero(places[:, k * FILTERS : (k + 1) * FILTERS] >= 0)
                    at, force = places[text, k * FILTERS + column], pull[text, k * FILTERS + column]
                    for i in range(width):
                        rows_used = words[at + i]
                        vectors = sum(t[rows_used[:, j]] for j, t in enumerate(self.tables))
                        change = np.zeros((FILTERS, DIMENSIONS))
                        np.add.at(change, column, force[:, None] * vectors)
                        slope = force[:, None] * f[i].T[column]
                        past[1][k][i] += change.T**2
                        f[i] -= rate * change.T / np.sqrt(past[1][k][i])
                        for j, table in enumerate(self.tables):
                            np.add.at(past[0][j], rows_used[:, j], (slope**2).sum(1))
                            np.add.at(table, rows_used[:, j], -rate * slope / np.sqrt(past[0][j][rows_used[:, j]])[:, None])

    def calibrate(self, logits: np.ndarray, language: np.ndarray, labels: np.ndarray) -> None:
        """For each language the threshold with the fewest errors; few texts lean on that of all."""

        def best(of: np.ndarray, near: float | None) -> float:
            order = np.argsort(logits[of])
            z, y = logits[of][order], labels[of][order]
            errors = np.r_[0, np.cumsum(y)] + np.r_[np.cumsum((1 - y)[::-1])[::-1], 0]
            cuts = np.r_[z[:1] - 1, (z[1:] + z[:-1]) / 2, z[-1:] + 1]
            cuts = cuts[errors == errors.min()]
            return float(np.median(cuts) if near is None else cuts[np.argmin(np.abs(cuts - near))])

        overall = best(np.ones(len(labels), bool), None) if 0 < labels.sum() < len(labels) else float(logits.max(initial=0)) + 1.0
        for i in range(len(self.thresholds)):
            of = language == i
            enough = labels[of].sum() >= 20 and (1 - labels[of]).sum() >= 20
            self.thresholds[i] = best(of, overall) if enough else overall

    def scores(self, buckets: np.ndarray, rows: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, of which 0.7 is the threshold in every language."""
        return 1 / (1 + np.exp(-(self.logits(buckets, rows) - self.thresholds[language])) * (0.3 / 0.7))


def _encoded(documents: DataFrame) -> DataFrame:
    """The language and the embedding rows of the words of each document, for the rows to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(letters_and_digits())
        for batch in batches:
            for first, last, _, words in sliced_words(reader, batch.column(0)):
                buckets, found = word_buckets(words), languages(reader, words)
                raw = [buckets[a:b].tobytes() for a, b in zip(words.rows, words.rows[1:], strict=False)]
                yield pa.record_batch(
                    [pa.array(raw, pa.binary()), pa.array(found), batch.column(1).slice(first, last - first)],
                    names=["words", "language", "label"],
                )

    return documents.select("text", "label").mapInArrow(run, "words binary, language long, label double")


def toxicity_score(
    documents: DataFrame, labels: DataFrame, is_held_out: Column, sample: int = 12_000, sample_chars: int = 30_000_000, epochs: int = 3
) -> Column:
    """The toxicity of the column ``text``, from 0 to 1; 0.7 and up counts as toxic.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1) of ``documents``. The classifier learns from a sample of labelled documents
    that are not held out, about half of them toxic where there are enough: at most about ``sample`` of them and
    ``sample_chars`` characters, drawn by a hash of their ids. A fifth of the sample sets the thresholds,
    one for each language; the language is told from common words of the text. Every whole text is scored; null and empty texts
    have no words and get the score of a text in which no filter responds. Without labels no text counts as toxic.
    """
    documents = documents.where(~is_held_out).select("doc_id", "text")
    sizes = documents.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    known, toxic = sizes.join(labels, "doc_id"), F.col("label") > 0
    n = known.agg(F.sum(toxic.cast("long")), F.sum((~toxic).cast("long")), F.avg("chars")).first()
    wanted = min(sample, int(sample_chars / max(n[2] or 1, 1))) / 2
    chance = F.when(toxic, min(1.0, wanted / max(n[0] or 1, 1))).otherwise(min(1.0, wanted / max(n[1] or 1, 1)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < chance * (1 << 20))
    # the drawn ids are bounded by ``sample``, so they can go to where the texts are
    learnt = _encoded(documents.join(F.broadcast(drawn.select("doc_id", "label").distinct()), "doc_id")).toArrow()
    model = TextConvolution()
    if learnt.num_rows:
        raw = learnt["words"].to_pylist()
        buckets = np.frombuffer(b"".join(raw), np.uint16).reshape(-1, len(PREFIXES))
        rows = np.concatenate([[0], np.cumsum([len(r) // (2 * len(PREFIXES)) for r in raw])])
        y, language = learnt["label"].to_numpy(), learnt["language"].to_numpy()
        cut = len(y) - len(y) // 5
        model.start_from_counts(buckets[: rows[cut]], rows[: cut + 1], y[:cut])
        model.fit(buckets[: rows[cut]], rows[: cut + 1], y[:cut], epochs)
        rest = cut if len(y) >= 500 else 0
        logits = model.logits(buckets[rows[rest] :], rows[rest:] - rows[rest])
        model.calibrate(logits, language[rest:], y[rest:])
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        reader, found = WordReader(letters_and_digits()), [np.zeros(0)]
        for _, _, _, words in sliced_words(reader, pa.array(texts, pa.large_string())):
            found.append(sent.value.scores(word_buckets(words), words.rows, languages(reader, words)))
        return pd.Series(np.concatenate(found))

    return score("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of them is held out from learning."""
    labels = labelled(spark.read.parquet(f"{data_dir}/labels.parquet"), "toxic")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    score = toxicity_score(documents, labels, held_out(3, 1))
    scored = documents.select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
