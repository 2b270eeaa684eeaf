"""Removal of word passages that occur more than once in a corpus, by seeds that are extended both ways."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.words import WordReader, Words, joined_hashes, mixed, row_slices, text_buffer, white_space

#: Words of a seed, at most; shorter passages have seeds of half their length.
SEED_WORDS = 12


def exact_reader() -> WordReader:
    """Reads words that end at white space and keeps capitals apart from small letters."""
    reader = WordReader(white_space())
    reader.values = mixed(np.arange(1, 257, dtype=np.uint64))
    return reader


def _least(values: np.ndarray, window: int) -> np.ndarray:
    """The least of every ``window`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (window - size)], values[window - size :]) if window > size else values


class Winnowing:
    """Chooses seeds by content: the least hash among the runs of some words inside every passage of ``length`` words.

    Equal passages so have equal seeds at equal places.
    """

    def __init__(self, length: int):
        self.length, self.words = length, min(SEED_WORDS, (length + 1) // 2)
        self.window = length - self.words + 1

    def passages(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of a text that could be seeds, and the seed of each passage."""
        runs = joined_hashes(words, self.words)
        return runs, _least(runs, self.window)

    def seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all seeds of a text that has at least one passage."""
        runs, chosen = self.passages(words)
        edge = np.zeros(self.window - 1, np.uint64)
        highest = ~_least(~np.concatenate([edge, chosen, edge]), self.window)
        at = np.flatnonzero(highest == runs)
        return at, runs[at]


def _texts(batch: pa.RecordBatch, column: str, reader: WordReader) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Words]]:
    """For each slice of a batch: its first and last row, its bytes, its row offsets and its words."""
    data, offsets = text_buffer(batch.column(column))
    for first, last in row_slices(offsets):
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        yield first, last, part, bounds, reader.read(part, bounds)


def _places(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    """The whole numbers in each list of a column; none for a null."""
    lists = batch.column(column)
    values, edges = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy().tolist()
    return [values[a:b] for a, b in zip(edges, edges[1:], strict=False)]


def _rows(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(c)) for c in columns], names=names)


def _seen_once(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each text (``number``) the places, as a list ``name``, of what occurs nowhere else.

    Only counts and least places are exchanged, so a key that occurs in every text is no larger than others.
    """
    once = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("number").alias("number"), F.min("place").alias("place")).where("n = 1")
    return once.groupBy("number").agg(F.collect_list("place").alias(name))


def without_passages(documents: DataFrame, length: int = 35) -> DataFrame:
    """The words of each text (``doc_id``, ``text``) that are left when repeated passages are removed.

    Words end at a blank or one of the control characters 9 to 13. A word goes if it lies in a run of ``length`` words that also starts
    anywhere else, in the same text or another. Returns ``doc_id, n_words, n_removed`` and ``kept``, the other words joined by one
    space. Null, empty and blank texts have no words. Texts shorter than a passage stay whole. Repeated rows are copies of each other.

    Texts are joined on their seeds. Around a seed that occurs again, a match is extended to both sides: each of the passages that hold the seed is
    compared with the passages around its other occurrences. All that are found again merge into maximal runs. Comparing goes by counts of
    hashes (64 bits for the seed, 96 for a passage), so no two occurrences are ever paired, however common a passage is.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("number"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    winnowing = Winnowing(length)

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = exact_reader()
        for batch in batches:
            numbers = batch.column("number").to_numpy()
            for first, last, _, _, words in _texts(batch, "text", reader):
                found: list[list[np.ndarray]] = [[], [], []]
                for row in np.flatnonzero(np.diff(words.rows) >= length).tolist():
                    at, seeds = winnowing.seeds(words.hashes[words.rows[row] : words.rows[row + 1]])
                    for column, values in zip(found, (seeds.view(np.int64), np.full(len(at), numbers[first + row]), at.astype(np.int32)), strict=True):
                        column.append(values)
                if found[0]:
                    yield _rows(found, ["seed", "number", "place"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = exact_reader()
        for batch in batches:
            numbers, lone_seeds = batch.column("number").to_numpy(), _places(batch, "lone_seeds")
            for first, last, _, _, words in _texts(batch, "text", reader):
                found: list[list[np.ndarray]] = [[], [], [], []]
                for row in np.flatnonzero(np.diff(words.rows) >= length).tolist():
                    own = words.hashes[words.rows[row] : words.rows[row + 1]]
                    runs, seeds = winnowing.passages(own)
                    at = np.flatnonzero(~np.isin(seeds, runs[lone_seeds[first + row]]))
                    if len(at):
                        values = (seeds[at] >> np.uint64(32)).astype(np.uint32).view(np.int32), joined_hashes(own, length)[at].view(np.int64)
                        for column, x in zip(found, (*values, np.full(len(at), numbers[first + row]), at.astype(np.int32)), strict=True):
                            column.append(x)
                if found[0]:
                    yield _rows(found, ["seed", "passage", "number", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = exact_reader()
        for batch in batches:
            lone_seeds, lone_passages = _places(batch, "lone_seeds"), _places(batch, "lone_passages")
            for first, last, part, bounds, words in _texts(batch, "text", reader):
                covered = np.zeros(len(words.starts) + 1, np.int64)
                for row in np.flatnonzero(np.diff(words.rows) >= length).tolist():
                    runs, seeds = winnowing.passages(words.hashes[words.rows[row] : words.rows[row + 1]])
                    again = ~np.isin(seeds, runs[lone_seeds[first + row]])
                    again[lone_passages[first + row]] = False
                    at = np.flatnonzero(again) + words.rows[row]
                    covered[at] += 1
                    covered[at + length] -= 1
                kept = np.cumsum(covered[:-1]) == 0
                before = np.r_[0, np.cumsum(kept)][words.rows]
                n_words, n_kept = np.diff(words.rows), np.diff(before)
                text = _joined(part, words, kept, before)
                columns = [batch.column("doc_id").slice(first, last - first), pa.array(n_words), pa.array(n_words - n_kept), text]
                yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    lone_seeds = _seen_once(texts.select("number", "text").mapInArrow(find_seeds, "seed long, number long, place int"), ["seed"], "lone_seeds")
    seeded = texts.join(lone_seeds, "number", "left")
    passages = seeded.mapInArrow(extend, "seed int, passage long, number long, place int")
    lone_passages = _seen_once(passages, ["seed", "passage"], "lone_passages")
    return seeded.join(lone_passages, "number", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def _joined(data: np.ndarray, words: Words, kept: np.ndarray, before: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space; ``before`` counts the kept words before each text."""
    starts, ends = words.starts[kept], words.ends[kept].copy()
    data, inside = np.append(data, np.uint8(0)), np.zeros(len(data) + 2, np.int8)
    last = before[1:][np.diff(before) > 0] - 1
    data[np.delete(ends, last)] = 0x20  # white space follows every word but a text's last
    ends += 1
    ends[last] -= 1
    inside[starts] += 1
    inside[ends] -= 1
    sizes = np.r_[0, np.cumsum(ends - starts)]
    raw = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.large_string(), len(before) - 1, [None, pa.py_buffer(sizes[before].astype(np.int64)), pa.py_buffer(raw)]).cast(pa.string())


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many of its words lie in repeated passages, and a digest of the others."""
    left = without_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
