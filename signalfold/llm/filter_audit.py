"""How quality filters interact: what each removes, alone and after others, in every order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
#: Counters of the sketch for each text, most counters of all (the merged sketch then takes 32 MB), and parts that merge on their own.
COUNTERS_PER_TEXT = 8
MOST_COUNTERS = 1 << 28
SEGMENTS = 64
#: Counters that each text raises, and texts that are counted before a task sends what it has.
RAISED = 3
HELD_TEXTS = 1 << 20


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: too short, too repetitive, too many capitals, holding odd signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    conditions = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def _counters(digests: pa.Array, size: int) -> np.ndarray:
    """The counters that each text raises, one row for each text, read off its digest."""
    _, offsets, data = digests.buffers()
    first = np.frombuffer(offsets, np.int32)[digests.offset]
    numbers = np.frombuffer(data, np.uint64, len(digests) * 4, int(first)).reshape(-1, 4)
    return (numbers[:, :RAISED] % np.uint64(size)).astype(np.int64)


def possible_repeats(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose 32-byte ``digest`` may occur more than once; all others are sure to be unique.

    A counting Bloom filter decides: every task counts its own texts, and the counts are summed in :data:`SEGMENTS` parts. A text
    is unique if one of its counters was raised once only. Beyond :data:`MOST_COUNTERS` the filter clears fewer texts, never a wrong one.
    """
    size = 1 << 16
    while size < min(COUNTERS_PER_TEXT * texts.count(), MOST_COUNTERS):
        size *= 2
    width = size // SEGMENTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts_held = [], 0

        def counts() -> pa.RecordBatch:
            raised, times = np.unique(np.concatenate(held), return_counts=True)
            raised = np.repeat(raised, np.minimum(times, 2))
            edges = np.searchsorted(raised, np.arange(SEGMENTS + 1) * width)
            parts = [(raised[a:b] % width).astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            return pa.record_batch([pa.array(range(SEGMENTS)), pa.array(parts, pa.binary())], names=["segment", "raised"])

        for batch in batches:
            if batch.num_rows:
                held.append(_counters(batch.column(0), size).ravel())
                texts_held += batch.num_rows
            if texts_held >= HELD_TEXTS:
                yield counts()
                held, texts_held = [], 0
        if held:
            yield counts()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, segment = np.zeros(width, np.uint32), None
        for batch in batches:
            segment = batch.column("segment")[:1]
            for raised in batch.column("raised"):
                np.add.at(total, np.frombuffer(raised.as_buffer(), np.uint32), 1)
        yield pa.record_batch([segment, pa.array([np.packbits(total > 1).tobytes()])], names=["segment", "again"])

    sent = texts.select("digest").mapInArrow(count, "segment long, raised binary")
    merged = sent.groupBy("segment").applyInArrow(merge, "segment long, again binary").orderBy("segment").collect()
    if not merged:
        return texts
    again = texts.sparkSession.sparkContext.broadcast(np.frombuffer(b"".join(r.again for r in merged), np.uint8))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = again.value
        for batch in batches:
            if batch.num_rows:
                at = _counters(batch.column("digest"), size)
                raised_again = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
                yield batch.filter(pa.array(raised_again.all(axis=1)))

    return texts.mapInArrow(keep, texts.schema)


def _steps() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every order and step, and for each of the 32 sets of failed filters what a document with that set adds there."""
    steps = [("".join(order), i) for order in permutations(FILTERS) for i in range(len(FILTERS))]
    bit = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    earlier = np.array([sum(bit[c] for c in order[:i]) for order, i in steps])
    own = np.array([bit[order[i]] for order, i in steps])
    failed = np.arange(1 << len(FILTERS))[:, None]
    here, fails = failed & earlier == 0, failed & own != 0
    orders_led = 120 // np.maximum(1, np.bitwise_count(failed))  # in as many orders one of the failed filters comes first
    return steps, {"kept": here & ~fails, "removed": here & fails, "redundant": ~here & fails, "unique_fails": failed == own, "shapley": fails * orders_led}


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every source, every order of five filters and every step in that order.

    A document (``doc_id, text, source``) fails A with fewer than 200 words, B if under half of its words are distinct, C if over 2 % of its
    characters are capitals A-Z, D if it holds one of ``#$%&*|``, and E if a smaller ``doc_id`` has the same text. Returns ``part`` (the
    source), ``filter_order``, ``step``, and the documents ``kept`` after it, ``removed`` by it, failing its filter but ``redundant``
    since removed before, failing it alone (``unique_fails``), removed though labelled good or as toxic (``good_lost``, ``toxic_lost``),
    and ``shapley``, what the filter removes summed over all orders.

    Texts are compared by the SHA-256 of the whole; a counting Bloom filter first clears those that are sure to be unique, so only possible
    repeats are exchanged. As counts add up, a repeat just moves one document to the set of failed filters that has E too. A null text is empty,
    and a null source is an empty one. Rows with a null ``doc_id`` never fail E, and equal rows don't repeat each other. A document counts as
    good or toxic if any row of ``labels`` (``doc_id, quality, toxic``) says 1. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    facts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        text_failures(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ).checkpoint()
    possible = possible_repeats(facts.where("doc_id IS NOT NULL"))
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    repeats = possible.join(first, ["digest", "doc_id"], "left_anti")
    moved = F.explode(F.array(F.struct("failed", F.lit(-1).alias("n")), F.struct((F.col("failed") + REPEATED).alias("failed"), F.lit(1).alias("n"))))
    counted = facts.select("doc_id", "part", "failed", F.lit(1).alias("n")).union(repeats.select("doc_id", "part", moved.alias("m")).select("doc_id", "part", "m.*"))
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    sums = [F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(name) for name, c in (("all", F.lit(1)), ("good", "quality"), ("toxic", "toxic"))]
    sets = counted.join(marks, "doc_id", "left").groupBy("part", "failed").agg(*sums)

    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, adds = _steps()
        for batch in batches:
            for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = {kind: np.zeros(1 << len(FILTERS), np.int64) for kind in ("all", "good", "toxic")}
                for row in found:
                    for kind, values in counts.items():
                        values[row["failed"]] = row[kind]
                columns = {name: counts["all"] @ table.astype(np.int64) for name, table in adds.items()}
                columns |= {f"{kind}_lost": counts[kind] @ adds["removed"].astype(np.int64) for kind in ("good", "toxic")}
                order, step = [s for s, _ in steps], pa.array([i + 1 for _, i in steps], pa.int32())
                yield pa.record_batch([pa.array([part] * len(steps)), pa.array(order), step, *(pa.array(columns[n]) for n in names)], names=["part", "filter_order", "step", *names])

    by_part = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "all", "good", "toxic")))  # 32 at most
    return by_part.mapInArrow(expand, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the five filters over all documents, by source."""
    return filter_interactions(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
