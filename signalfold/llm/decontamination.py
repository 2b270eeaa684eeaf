"""Removal of benchmark passages from documents, found with an FM-index over each shard of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from signalfold.llm.words import WordReader, letters_and_digits, row_slices, sliced_words, text_buffer

#: Every how many positions the index stores one.
SAMPLE_STEP = 8
#: Characters of benchmark text that one broadcast holds at most (or one longer item).
PASS_CHARS = 16_000_000


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes of a sequence in order; each 0 ends a run and counts as a symbol of its own."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + int(ends.sum()))
    step, size = 1, len(symbols)
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.ones(size, np.int64)
        new[0] = 0
        new[1:] = key[order][1:] != key[order][:-1]
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == size - 1 or step >= size:
            return order
        step *= 2


class FmIndex:
    """Counts and locates patterns in runs of symbols (1 and up) that are separated by 0.

    The Burrows-Wheeler transform is kept as a wavelet tree with one bit vector per level, whose ranks are
    running counts. Positions are kept for every eighth symbol and for the first of each run, so walking
    back from a match never leaves its run.
    """

    def __init__(self, symbols: np.ndarray, top: int):
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.size, self.last = len(symbols), last
        self.levels = []
        for level in reversed(range(max(1, int(top).bit_length()))):
            bits = (last >> level & 1).astype(bool)
            self.levels.append((level, np.concatenate([[0], np.cumsum(bits)]), int((~bits).sum())))
            last = np.concatenate([last[~bits], last[bits]])
        position = np.arange(len(symbols))
        kept = position % SAMPLE_STEP == 0
        kept[1:] |= symbols[:-1] == 0
        self.positions = np.where(kept[order], order, -1)

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first row of ``symbol`` followed by what the rows from ``row`` on begin with."""
        first = np.zeros_like(row)
        for level, ones, zeros in self.levels:
            bit = (symbol >> level & 1).astype(bool)
            row = np.where(bit, zeros + ones[row], row - ones[row])
            first = np.where(bit, zeros + ones[first], first - ones[first])
        return self.before[symbol] + row - first

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of all occurrences; short patterns are filled with 0 at the left."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[which, column]
            on = symbol > 0
            low[on], high[on] = self.step(symbol[on], low[on]), self.step(symbol[on], high[on])
            left = low < high
            which, low, high = which[left], low[left], high[left]
        times = high - low
        which = np.repeat(which, times)
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        found, steps = self.positions[rows], 0
        while (open_ := np.flatnonzero(found < 0)).size:
            steps += 1
            rows[open_] = self.step(self.last[rows[open_]], rows[open_])
            there = self.positions[rows[open_]]
            found[open_] = np.where(there < 0, -1, there + steps)
        return which, found


@dataclass
class Phrases:
    """Windows of benchmark items as rows of symbols, and the items that hold each window."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: list[str]


def phrases(item_ids: list, texts: pa.Array, window: int) -> Phrases | None:
    """The distinct windows of all items; None where no item has a word."""
    reader, rows, items = WordReader(letters_and_digits()), [], []
    for first, last, _, words in sliced_words(reader, texts):
        for i in range(first, last):
            own = words.hashes[words.rows[i - first] : words.rows[i - first + 1]]
            size = min(window, len(own))
            for at in range(len(own) - size + 1 if size else 0):
                rows.append(np.concatenate([np.zeros(window - size, np.uint64), own[at : at + size]]))
                items.append(i)
    if not rows:
        return None
    table = np.stack(rows)
    filled = np.arange(window) >= window - np.array([int((r != 0).sum()) for r in rows])[:, None]
    vocabulary = np.unique(table[filled])
    symbols = np.where(filled, np.searchsorted(vocabulary, table) + 1, 0)
    windows, which = np.unique(symbols, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.array(items)], axis=1), axis=0)
    bounds = np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1))
    names = ["" if i is None else str(i) for i in item_ids]
    return Phrases(vocabulary, windows, (windows > 0).sum(1), bounds, pairs[:, 1], names)


@dataclass
class Hits:
    """What a batch of texts shares with the benchmark, by text."""

    n_words: list[int]
    n_hit: list[int]
    items: list[set[str]]
    spans: list[list[tuple[int, int]]]


def _runs(symbols: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``least`` known words within a text: their first and last + 1 word."""
    known = symbols > 0
    edge = np.zeros(len(symbols) + 1, bool)
    edge[rows] = True
    before, after = np.zeros(len(symbols), bool), np.zeros(len(symbols), bool)
    before[1:], after[:-1] = known[:-1], known[1:]
    starts = np.flatnonzero(known & (~before | edge[:-1]))
    ends = np.flatnonzero(known & (~after | edge[1:])) + 1
    long = ends - starts >= least
    return starts[long], ends[long]


def scan(texts: pa.Array, reader: WordReader, parts: list[Phrases]) -> Hits:
    """Finds the words of each text that lie in an occurrence of a window.

    A window holds benchmark words only, so the index takes the runs of such words that are long enough for one.
    """
    out = Hits([], [], [], [])
    held, starts, ends, lengths = [], [], [], []
    for _, _, _, words in sliced_words(reader, texts):
        held.append(words.hashes)
        starts.append(words.starts)
        ends.append(words.ends)
        lengths.append(np.diff(words.rows))
    if not held:
        return out
    hashes, starts, ends, lengths = (np.concatenate(x) for x in (held, starts, ends, lengths))
    rows = np.concatenate([[0], np.cumsum(lengths)])
    out.items = [set() for _ in lengths]
    cover = np.zeros(len(hashes) + 1, np.int64)
    for p in parts:
        at = np.minimum(np.searchsorted(p.vocabulary, hashes), len(p.vocabulary) - 1)
        symbols = np.where(p.vocabulary[at] == hashes, at + 1, 0)
        first, last = _runs(symbols, rows, int(p.lengths.min()))
        if not len(first):
            continue
        sizes = last - first + 1
        words = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        indexed = symbols[np.minimum(words, len(symbols) - 1)]
        indexed[np.cumsum(sizes) - 1] = 0
        window, position = FmIndex(indexed, len(p.vocabulary)).find(p.windows)
        begin = words[position]
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + p.lengths[window], -1)
        text = np.searchsorted(rows, begin, "right") - 1
        for row, w in np.unique(np.stack([text, window], axis=1), axis=0) if len(text) else ():
            out.items[row].update(p.item_ids[i] for i in p.items[p.item_bounds[w] : p.item_bounds[w + 1]])
    hit = np.cumsum(cover)[:-1] > 0
    counts = np.concatenate([[0], np.cumsum(hit)])
    out.n_words = lengths.tolist()
    out.n_hit = (counts[rows[1:]] - counts[rows[:-1]]).tolist()
    for row in range(len(lengths)):
        own = np.flatnonzero(hit[rows[row] : rows[row + 1]]) + rows[row] if out.n_hit[row] else np.zeros(0, int)
        gaps = np.flatnonzero(np.diff(own) > 1)
        begin, end = own[np.r_[0, gaps + 1]] if own.size else own, own[np.r_[gaps, -1]] if own.size else own
        out.spans.append(list(zip(starts[begin].tolist(), ends[end].tolist(), strict=True)))
    return _within_texts(out, texts)


def _within_texts(out: Hits, texts: pa.Array) -> Hits:
    """Byte spans counted from the start of their own text, where slices counted from their first."""
    _, offsets = text_buffer(texts)
    for first, last in row_slices(offsets):
        for row in range(first, last):
            shift = int(offsets[row] - offsets[first])
            out.spans[row] = [(a - shift, b - shift) for a, b in out.spans[row]]
    return out


def _broadcast_phrases(benchmark: DataFrame, window: int) -> list:
    """Benchmark windows in broadcasts of bounded size, however large the benchmark is."""
    items = benchmark.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes, sent = chars // PASS_CHARS + 1, []
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        found = phrases(part["item_id"].to_pylist(), part["text"], window)
        if found:
            sent.append(benchmark.sparkSession.sparkContext.broadcast(found))
    return sent


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document repeats benchmark text.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z read as a-z. A document's word
    is hit if it lies in ``window`` consecutive words that an item (``item_id``, ``text``) has too, or in the
    whole text of a shorter item. Returns ``doc_id, n_words, n_hit``, the distinct ``items`` with such a
    window in order of their ids' text, and the ``spans`` of UTF-8 bytes to remove. Null and empty texts
    have no words; an item with a null id counts under an empty one; repeated documents are each reported.
    """
    sent = _broadcast_phrases(benchmark, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, parts = WordReader(letters_and_digits()), [b.value for b in sent]
        for batch in batches:
            hits = scan(batch.column(1), reader, parts)
            spans = [[{"start": a, "end": b} for a, b in row] for row in hits.spans]
            yield pa.record_batch(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(hits.n_words, pa.int64()),
                    pa.array(hits.n_hit, pa.int64()),
                    pa.array([sorted(x) for x in hits.items], pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    schema = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents with every hit passage cut out of ``text`` (see :func:`benchmark_overlap`).

    Other columns and clean texts stay as they are. A blank takes the place of a passage.
    """
    sent = _broadcast_phrases(benchmark, window)
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, parts = WordReader(letters_and_digits()), [b.value for b in sent]
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(scan(batch.column(at), reader, parts).spans):
                if spans:
                    raw, kept = texts[row].encode(), 0
                    pieces = []
                    for start, end in spans:
                        pieces.append(raw[kept:start])
                        kept = end
                    texts[row] = b" ".join([*pieces, raw[kept:]]).decode()
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, names=batch.schema.names)

    fields = [StructField("text", StringType()) if i == at else f for i, f in enumerate(documents.schema.fields)]
    return documents.mapInArrow(run, StructType(fields))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those hit by benchmark text, and a digest of the items concerned."""
    overlap = benchmark_overlap(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
