"""Removal of long byte strings that occur more than once in a corpus, by a distributed merge sort of suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.words import mixed, row_slices, text_buffer

#: Bytes of the strings whose hashes choose the anchors.
GRAM = 60
#: Anchors in one packed row, suffixes in one sorted run, and suffixes that a task merges.
PACKED_ANCHORS = 1_000_000
RUN_SUFFIXES = 60_000
MERGED_SUFFIXES = 80_000
#: Most bits of the filter that goes to all tasks. A fuller filter lets more suffixes pass and loses none.
FILTER_BITS = 1 << 28
_STEP = 0x9E3779B97F4A7C15


class Anchors:
    """Chooses positions by content, so that equal strings of ``length`` bytes have an anchor at the same place.

    An anchor is where the least hash of all :data:`GRAM`-byte strings inside such a string begins.
    """

    def __init__(self, length: int):
        self.length, self.gram = length, min(GRAM, max(1, length // 2))
        self.values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
        self.powers = self.inverse = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            for name, factor in (("powers", _STEP), ("inverse", pow(_STEP, -1, 1 << 64))):
                steps = np.full(max(len(data), 1 << 21) + 1, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=out[1:])
        return out

    def hashes(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the strings from ``start`` to ``end``, given the running sums."""
        first = self.inverse[: len(sums)][start]
        return mixed((sums[end] - sums[start]) * first)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the anchors, their hashes, and the running sums."""
        sums, window = self.sums(data), self.length - self.gram + 1
        count = len(data) - self.length + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), sums
        grams = self.hashes(sums, slice(0, len(data) - self.gram + 1), slice(self.gram, None))
        least = _sliding(np.minimum, grams, window)
        inside = np.zeros(len(data) + 1, np.int64)  # where a whole string fits in its text
        sizes = np.diff(offsets)
        np.add.at(inside, offsets[:-1][sizes >= self.length], 1)
        np.add.at(inside, offsets[1:][sizes >= self.length] - self.length + 1, -1)
        least[np.cumsum(inside)[:count] == 0] = 0
        edge = np.zeros(window - 1, np.uint64)
        best = _sliding(np.maximum, np.concatenate([edge, least, edge]), window)
        at = np.flatnonzero((best == grams) & (grams > 0))
        return at, grams[at], sums


def _sliding(choose: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """The least or largest of every ``window`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= window:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - (window - size)], values[window - size :]) if window > size else values


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share at their start, of which ``known`` are known to be equal."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def merged(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """The order of all runs' strings as (run, place), and the prefix that each shares with the one before.

    Runs are sorted and know the prefix that each string shares with the one before it in its run. A tree of losers keeps,
    for each player, the prefix shared with the last winner over it. Of two players the one that shares more with the last
    output is smaller; only for equal prefixes are further bytes read, from there on.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    place, ends = [0] * size, [len(r[0]) for r in runs] + [0] * (size - len(runs))
    heads = [r[0][0] if r[0] else None for r in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [-1] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs."""
        x, y = heads[a], heads[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = common_prefix(x, y, shared[a])
        if x[common:] <= y[common:]:
            shared[b] = common
            return a, b
        shared[a] = common
        return b, a

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner, order, prefixes = build(1), [], []
    while heads[winner] is not None:
        at = place[winner]
        order.append((winner, at))
        prefixes.append(shared[winner])
        at += 1
        place[winner] = at
        if at < ends[winner]:
            heads[winner], shared[winner] = runs[winner][0][at], runs[winner][1][at]
        else:
            heads[winner] = None
        node = (winner + size) >> 1
        while node:
            other = losers[node]
            if heads[other] is not None:
                if heads[winner] is None or shared[other] > shared[winner]:
                    winner, losers[node] = other, winner
                elif shared[other] == shared[winner]:
                    winner, losers[node] = play(winner, other)
            node >>= 1
    return order, prefixes


def repeated_starts(right_prefix: np.ndarray, left: list[bytes], length: int, gram: int) -> np.ndarray:
    """For each anchor (in suffix order) and distance d: whether the string that starts d bytes before it occurs at another anchor.

    It does where another anchor shares the d bytes before and the ``length`` - d bytes from it on. Both are runs of neighbours: in
    the order of the suffixes, and in that of the reversed texts before the anchors.
    """
    count, most = len(left), length - gram + 1
    out = np.zeros((count, most), bool)
    near = right_prefix >= gram
    near = near | np.r_[near[1:], False] if count else near
    some = np.flatnonzero(near)
    if not some.size:
        return out
    before = [left[i] for i in some]
    order = sorted(range(len(some)), key=before.__getitem__)
    left_prefix = np.array([0, *(common_prefix(before[a], before[b]) for a, b in zip(order, order[1:], strict=False))])
    right, order = right_prefix[some], np.array(order)
    group = np.zeros(len(some), np.int64)
    for d in range(most):
        group[order] = np.cumsum(left_prefix < d)
        key = np.cumsum(right < length - d) * (len(some) + 1) + group
        by_key = np.argsort(key)
        same = np.diff(key[by_key]) == 0
        out[some[by_key[1:][same]], d] = out[some[by_key[:-1][same]], d] = True
    return out


def _segments(documents: DataFrame, length: int, bits: int, parts: int) -> tuple[np.ndarray, int, np.ndarray]:
    """The filter of repeated anchors, their number, and a sample of how their suffixes begin."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, held, begins = Anchors(length), [], []

        def rows() -> pa.RecordBatch:
            every, begin = np.concatenate(held), np.concatenate(begins)
            part = (every % np.uint64(bits) // np.uint64(bits // parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            own = [every[order[a:b]].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            sample = [begin[i::parts].tobytes() for i in range(parts)]
            return pa.record_batch([pa.array(range(parts)), pa.array(own, pa.binary()), pa.array(sample, pa.binary())], names=names)

        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for first, last in row_slices(offsets):
                part = data[offsets[first] : offsets[last]]
                at, hashes, _ = anchors.find(part, offsets[first : last + 1] - offsets[first])
                held.append(hashes)
                begins.append(_beginnings(part, at[hashes % np.uint64(512) == 0]))
                if sum(map(len, held)) >= PACKED_ANCHORS:
                    yield rows()
                    held, begins = [], []
        if held:
            yield rows()

    def repeated(part: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(part["hashes"].to_pylist()), np.uint64))
        again = hashes[1:] == hashes[:-1]
        segment = np.zeros(bits // parts, bool)
        segment[(hashes[1:][again] % np.uint64(bits // parts)).astype(np.int64)] = True
        sample = b"".join(part["begins"].to_pylist())
        row = [part["part"][:1], pa.array([int(again.sum())]), pa.array([np.packbits(segment).tobytes()]), pa.array([sample], pa.binary())]
        return pa.table(row, names=["part", "n", "bits", "begins"])

    names = ["part", "hashes", "begins"]
    dealt = documents.select("text").mapInArrow(deal, "part long, hashes binary, begins binary")
    found = dealt.groupBy("part").applyInArrow(repeated, "part long, n long, bits binary, begins binary").toArrow()
    table = np.zeros((parts, bits // parts // 8), np.uint8)
    for i, raw in zip(found["part"].to_pylist(), found["bits"].to_pylist(), strict=True):
        table[i] = np.frombuffer(raw, np.uint8)
    begins = np.sort(np.frombuffer(b"".join(found["begins"].to_pylist()), np.uint64))
    return table.ravel(), int(sum(found["n"].to_pylist())), begins


def _beginnings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first 8 bytes of each suffix as a number that sorts like them."""
    return data[at[:, None] + np.arange(8)].copy().view(">u8").ravel().astype(np.uint64) if len(at) else np.zeros(0, np.uint64)


def _sorted_runs(documents: DataFrame, length: int, filter_: object, borders: object) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at repeated anchors, one row for each range of suffixes.

    Anchors of a slice with equal surroundings are settled here: all strings around them are repeated. One of them goes on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, bits, cuts = Anchors(length), filter_.value, borders.value
        reach = length - anchors.gram
        items: list[tuple] = []
        done: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            items.sort()
            begin = np.array([int.from_bytes(x[0][:8]) for x in items], np.uint64)
            edges = np.r_[0, np.searchsorted(begin, cuts, "left"), len(items)]
            columns: list[list] = [[] for _ in range(8)]
            for i in range(len(cuts) + 1):
                own = items[edges[i] : edges[i + 1]]
                right = [x[0] for x in own]
                shared = [0, *(common_prefix(a, b) for a, b in zip(right, right[1:], strict=False))][: len(own)]
                settled = np.concatenate(done).tobytes() if done and i == 0 else b""
                values = (
                    i, bytes(shared), bytes(len(r) for r in right), b"".join(r[s:] for r, s in zip(right, shared, strict=True)),
                    bytes(len(x[1]) for x in own), b"".join(x[1] for x in own), np.array([x[2:] for x in own], np.int64).tobytes(), settled,
                )
                if own or settled:
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, [pa.int64(), *[pa.binary()] * 7], strict=True)], names=names)

        for batch in batches:
            numbers = batch.column(0).to_numpy()
            data, offsets = text_buffer(batch.column(1))
            for first, last in row_slices(offsets):
                part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                at, hashes, sums = anchors.find(part, bounds)
                place = hashes % np.uint64(len(bits) * 8)
                at = at[(bits[(place >> np.uint64(3)).astype(np.int64)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)]
                if not len(at):
                    continue
                row = np.searchsorted(bounds, at, "right") - 1
                start, end = np.maximum(at - reach, bounds[row]), np.minimum(at + length, bounds[row + 1])
                around = anchors.hashes(sums, start, end) + mixed((at - start).astype(np.uint64))
                _, one, which, times = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
                alike = np.flatnonzero(times[which] > 1)
                if len(alike):
                    last_start = np.minimum(at, end - length)[alike]
                    good = last_start >= start[alike]
                    low, high = start[alike] - bounds[row[alike]], last_start + length - bounds[row[alike]]
                    done.append(np.stack([numbers[first + row[alike]], low, high], axis=1)[good].astype(np.int64))
                raw = part.tobytes()
                for i in one.tolist():
                    a, b = int(at[i]), int(bounds[row[i]])
                    items.append((raw[a : end[i]], raw[start[i] : a][::-1], int(numbers[first + row[i]]), a - b))
                if len(items) >= RUN_SUFFIXES:
                    yield rows()
                    items, done = [], []
        if items:
            yield rows()

    names = ["part", "shared", "sizes", "rest", "left_sizes", "left", "owners", "settled"]
    schema = "part long, shared binary, sizes binary, rest binary, left_sizes binary, left binary, owners binary, settled binary"
    return documents.mapInArrow(run, schema)


def _pieces(raw: bytes, sizes: bytes) -> list[bytes]:
    edges = np.r_[0, np.cumsum(np.frombuffer(sizes, np.uint8), dtype=np.int64)].tolist()
    return [raw[a:b] for a, b in zip(edges, edges[1:], strict=False)]


def repeated_ranges(runs: DataFrame, length: int) -> DataFrame:
    """The byte ranges (``number`` of the text, ``start``, ``end``) covered by repeated strings, from sorted runs."""
    gram = Anchors(length).gram

    def merge(part: pa.Table) -> pa.Table:
        decoded, lefts, owners = [], [], []
        for shared, sizes, rest, left_sizes, left, owner in zip(*(part[c].to_pylist() for c in part.column_names[1:7]), strict=True):
            tails = _pieces(rest, bytes(a - b for a, b in zip(sizes, shared, strict=True)))
            strings, before = [], b""
            for common, tail in zip(shared, tails, strict=True):
                before = before[:common] + tail
                strings.append(before)
            decoded.append((strings, list(shared)))
            lefts.append(_pieces(left, left_sizes))
            owners.append(np.frombuffer(owner, np.int64).reshape(-1, 2))
        order, prefixes = merged(decoded)
        found = repeated_starts(np.array(prefixes, np.int64), [lefts[r][i] for r, i in order], length, gram)
        first = np.r_[0, np.cumsum([len(o) for o in owners])]
        who = np.concatenate(owners)[[first[r] + i for r, i in order]] if order else np.zeros((0, 2), np.int64)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, near), (_, far) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        new = np.stack([who[row, 0], who[row, 1] - far + 1, who[row, 1] - near + length], axis=1)
        settled = np.frombuffer(b"".join(part["settled"].to_pylist()), np.int64).reshape(-1, 3)
        every = np.concatenate([new, settled])
        return pa.table([pa.array(every[:, i]) for i in range(3)], names=["number", "start", "end"])

    return runs.groupBy("part").applyInArrow(merge, "number long, start long, end long")


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """The bytes of each text (``doc_id``, ``text``) that are left when repeated strings are removed.

    A byte goes if it is covered by a string of ``length`` (up to 255) UTF-8 bytes that also starts anywhere else, in the
    same text or another; overlaps count, and matches never cross texts. Returns ``doc_id, n_bytes``, the removed ``spans`` (start, end)
    and the ``kept`` bytes, which may begin or end inside a character. Null and empty texts have none. Repeated rows are copies of each other.

    Content chooses anchors, so equal strings have theirs at equal places. Suffixes at anchors that occur twice are sorted where the text
    is, front-coded, exchanged by range and merged. Neighbours in that order tell which strings around the anchors are repeated.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("number", F.xxhash64("doc_id", "text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spark, parts = documents.sparkSession, 8
    bits = 1 << 16
    while bits < min(size // 4, FILTER_BITS):
        bits *= 2
    while parts < size // (50 * PACKED_ANCHORS) and parts < bits // 64:
        parts *= 2
    table, repeated, begins = _segments(texts, length, bits, parts)
    ranges = repeated // MERGED_SUFFIXES + 1
    cuts = np.unique(begins[np.linspace(0, len(begins) - 1, int(ranges) + 1).astype(int)[1:-1]]) if len(begins) else begins
    context = spark.sparkContext
    runs = _sorted_runs(texts.select("number", "text"), length, context.broadcast(table), context.broadcast(cuts))
    spans = repeated_ranges(runs, length).groupBy(F.col("number").alias("of")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                raw, joined = text.encode(), []
                for a, b in sorted((s["start"], s["end"]) for s in found or ()):
                    if joined and a <= joined[-1][1]:
                        joined[-1][1] = max(b, joined[-1][1])
                    else:
                        joined.append([a, b])
                edges = [0, *(x for pair in joined for x in pair), len(raw)]
                sizes.append(len(raw))
                removed.append([{"start": a, "end": b} for a, b in joined])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    joined = texts.join(spans, F.col("number") == F.col("of"), "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: what was removed as repeated, and a digest of what is left."""
    left = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
