"""Groups of near copies: an exact similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.components import components
from signalfold.llm.words import WordReader, joined_hashes, mixed, sliced_words, white_space

#: Shingles that a task counts at once, and of which a packed row holds at most about this many.
BUCKET_SHINGLES = 2_000_000
PACKED_SHINGLES = 1_000_000
#: Sets that are compared in one tile.
TILE_SETS = 1500
#: Bits of a set's signature.
SIGNATURE_BITS = 2048


def shingle_sets(reader: WordReader, texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in order; a shorter text is one shingle, a text without words has none."""
    for first, last, _, words in sliced_words(reader, texts):
        whole = joined_hashes(words.hashes, length)
        for a, b in zip(words.rows[: last - first], words.rows[1:], strict=False):
            yield np.unique(whole[a : b - length + 1]) if b - a >= length else joined_hashes(words.hashes[a:b], b - a)[: b - a]


def set_number(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _numbered(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id``, the size of its set, and the set's number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(white_space())
        for batch in batches:
            found = [(len(s), set_number(s)) for s in shingle_sets(reader, batch.column(1), length)]
            sizes, numbers = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int64())], names=["doc_id", "n", "number"]
            )

    return documents.mapInArrow(run, "doc_id long, n long, number long")


def _dealt(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """All sets' shingles, dealt into buckets by their first bits; copies in a batch count once.

    A row packs the shingles of many sets: the sets' numbers and sizes, how many shingles of each are here, and
    both halves of each shingle.
    """

    def rows(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(list(sets.values()))
        numbers, sizes = np.array(list(sets)), np.array([len(s) for s in sets.values()])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        bucket = ((every >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        columns: list[list] = [[], [], [], [], [], []]
        for i in range(buckets):
            own = order[edges[i] : edges[i + 1]]
            counts = np.bincount(owner[own], minlength=len(sizes))
            here = np.flatnonzero(counts)
            values = (i, numbers[here], sizes[here], counts[here], every[own] & np.uint64(0xFFFFFFFF), every[own] >> np.uint64(32))
            for column, value, kind in zip(columns, values, (None, "<i8", "<u4", "<u4", "<u4", "<u4"), strict=True):
                column.append(value if kind is None else value.astype(kind).tobytes())
        kinds = [pa.int64(), *[pa.binary()] * 5]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    names = ["bucket", "numbers", "sizes", "counts", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, sets, held = WordReader(white_space()), {}, 0
        for batch in batches:
            for shingles in shingle_sets(reader, batch.column(1), length):
                number = set_number(shingles)
                if len(shingles) and number not in sets:
                    sets[number] = shingles
                    held += len(shingles)
                if held >= PACKED_SHINGLES:
                    yield rows(sets)
                    sets, held = {}, 0
        if sets:
            yield rows(sets)

    return documents.mapInArrow(run, "bucket long, numbers binary, sizes binary, counts binary, low binary, high binary")


def _shared(dealt: DataFrame, groups: int) -> DataFrame:
    """Of each bucket the shingles that different sets share, with a measure of how many do, sent back to groups of sets."""

    def run(bucket: pa.Table) -> pa.Table:
        numbers, sizes = _joined(bucket["numbers"], "<i8"), _joined(bucket["sizes"], "<u4")
        owner = np.repeat(np.arange(len(numbers), dtype=np.uint32), _joined(bucket["counts"], "<u4"))
        key = _joined(bucket["high"], "<u4").astype(np.uint64) << np.uint64(32) | _joined(bucket["low"], "<u4")
        order = np.argsort(key)
        key, owner = key[order], owner[order]
        del order
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        own = numbers[owner]
        shared = np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first)
        times = np.diff(np.r_[first, len(key)])
        rarity = np.minimum(8 * np.log2(times), 255).astype(np.uint8)
        kept = np.repeat(shared, times)
        key = key[kept]
        rarity, owner = np.repeat(rarity, times)[kept], owner[kept]
        group = (numbers % groups)[owner]
        order = np.lexsort((owner, group))
        edges = np.searchsorted(group[order], np.arange(groups + 1))
        columns: list[list] = [[], [], [], [], [], []]
        for i in np.flatnonzero(np.diff(edges)):
            part = order[edges[i] : edges[i + 1]]
            who, counts = np.unique(owner[part], return_counts=True)
            for column, value in zip(columns, (int(i), numbers[who], sizes[who], counts.astype("<u4"), key[part], rarity[part]), strict=True):
                column.append(value if isinstance(value, int) else value.tobytes())
        kinds = [pa.int64(), *[pa.binary()] * 5]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["part", "numbers", "sizes", "counts", "keys", "rarity"])

    schema = "part long, numbers binary, sizes binary, counts binary, keys binary, rarity binary"
    return dealt.groupBy("bucket").applyInArrow(run, schema)


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a similar one, with all their shared shingles and those by which such a set is found.

    Similar sets share one of the first shingles of both when all shingles are put in one order and ``first`` is the size less the
    least overlap, plus one. Rare shingles come first. Those that no other set has can't be shared, so a set with enough of them has no
    partner.
    """

    def run(group: pa.Table) -> pa.Table:
        numbers, sizes, counts = (_joined(group[c], k) for c, k in (("numbers", "<i8"), ("sizes", "<u4"), ("counts", "<u4")))
        keys, rarity = _joined(group["keys"], "<u8"), _joined(group["rarity"], "u1")
        owner = np.repeat(numbers, counts)
        order = np.lexsort((keys, rarity, owner))
        keys, owner = keys[order], owner[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])] if len(keys) else np.zeros(0, bool)
        keys, owner = keys[new], owner[new]
        size_of = dict(zip(numbers.tolist(), sizes.tolist(), strict=True))
        who, start = np.unique(owner, return_index=True)
        rows = []
        for number, a, b in zip(who.tolist(), start, np.r_[start[1:], len(owner)], strict=True):
            size = size_of[number]
            first = size - -(-percent * size // 100) + 1 - (size - (b - a))
            if first > 0:
                rows.append((number, size, keys[a : a + first].astype(np.int64), np.sort(keys[a:b]).tobytes()))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        return pa.table([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=["number", "n", "first", "shingles"])

    return shared.groupBy("part").applyInArrow(run, "number long, n long, first array<long>, shingles binary")


def similar_pairs(numbers: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile which are similar, directly or through others.

    ``side`` is 0 or 1; where a tile has both, only sets of different sides are compared. Bits set in one signature and not in
    the other count shingles that are surely not shared, which bounds the overlap; only then are the sets themselves intersected.
    """
    order = np.argsort(sizes, kind="stable")
    numbers, sizes, side, sets = numbers[order], sizes[order], side[order], [sets[i] for i in order]
    signature = np.zeros((len(sets), SIGNATURE_BITS), bool)
    for i, s in enumerate(sets):
        signature[i, (s % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
    signature = np.packbits(signature, axis=1).view(np.uint64)
    held, group, links = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    crossed = side.min() != side.max()
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        others = np.arange(i + 1, last)
        others = others[(group[others] != group[i]) & ((side[others] != side[i]) if crossed else True)]
        if not others.size:
            continue
        missing = np.bitwise_count(signature[i] & ~signature[others]).sum(1, dtype=np.int64)
        spare = np.bitwise_count(signature[others] & ~signature[i]).sum(1, dtype=np.int64)
        most = np.minimum(held[i] - missing, held[others] - spare)
        others = others[(100 + percent) * most >= percent * (sizes[i] + sizes[others])]
        for j in others:
            if group[j] == group[i]:
                continue
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if (100 + percent) * overlap >= percent * (sizes[i] + sizes[j]):
                links.append((int(numbers[i]), int(numbers[j])))
                group[group == group[j]] = group[i]
    return links


def _tiles(candidates: DataFrame, percent: int) -> DataFrame:
    """The candidates, each in every tile where it meets others of its component.

    A small component is one tile. A larger one is cut into bands of sizes and these into lots; a tile is a lot, or a pair
    of lots of the same or neighbouring bands, for similar sets are never further apart in size.
    """
    keys = candidates.select("number", F.explode("first").alias("key"))
    least = keys.groupBy("key").agg(F.min("number").alias("b"))
    roots = components(keys.join(least, "key").select(F.col("number").alias("a"), "b"))
    members = candidates.join(roots, F.col("number") == F.col("node"), "left").withColumn("root", F.coalesce("root", "number"))
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int")
    counts = members.groupBy("root", band.alias("band")).agg(F.count("*").alias("count"))
    whole = counts.groupBy("root").agg(F.sum("count").alias("total")).where("total > 1")
    lots = counts.join(whole, "root").withColumn("lots", F.when(F.col("total") > TILE_SETS, F.ceil(F.col("count") / TILE_SETS)).otherwise(0))
    lots = lots.groupBy("root").agg(F.map_from_entries(F.collect_list(F.struct("band", "lots"))).alias("lots"), F.first("total").alias("total"))
    placed = members.drop("first", "node").withColumn("band", band).join(lots, "root")
    lot = F.pmod(F.xxhash64("number"), F.element_at("lots", F.col("band")))
    tile = """
        case when total <= {0} then array(named_struct('tile', '', 'side', 0))
        else flatten(transform(array(band - 1, band, band + 1), other -> transform(
            filter(sequence(0L, coalesce(try_element_at(lots, other), 0L)), x -> x < coalesce(try_element_at(lots, other), 0L)),
            x -> if((other, x) < (band, lot),
                named_struct('tile', concat_ws(' ', other, x, band, lot), 'side', 1),
                named_struct('tile', concat_ws(' ', band, lot, other, x), 'side', 0))))) end
    """.format(TILE_SETS)
    return placed.withColumn("lot", F.when(F.col("total") > TILE_SETS, lot)).select("root", F.inline(F.expr(tile)), "number", "n", "shingles")


def near_copy_groups(documents: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """The group of near copies that each document (``doc_id``, ``text``) belongs to.

    A document's set holds its distinct shingles of ``length`` words, with A-Z read as a-z; a shorter text is one shingle. Two documents
    are linked when their sets' intersection is at least ``percent`` hundredths of the union. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to. Null and empty texts have no
    shingles and are linked with nothing. Repeated rows are copies like others. No link between different texts is lost.

    Equal sets count once. Spark counts how many sets have each shingle; rare ones lead to candidates, whose
    sets are compared in tiles of bounded size.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    numbered = _numbered(texts, length).checkpoint()
    total = numbered.agg(F.sum("n")).first()[0] or 0
    buckets = int(total // BUCKET_SHINGLES + 1)
    candidates = _candidates(_shared(_dealt(texts, length, buckets), buckets), percent).checkpoint()

    def compare(tile: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, "<u8") for s in tile["shingles"].to_pylist()]
        numbers, sizes, side = (tile[c].to_numpy() for c in ("number", "n", "side"))
        links = similar_pairs(numbers, sizes, sets, side, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # rows come from a join by root: without this, all tiles of a large component would stay in one task
    tiles = _tiles(candidates, percent).repartition("root", "tile")
    links = tiles.groupBy("root", "tile").applyInArrow(compare, "a long, b long")
    roots = components(links)
    first = numbered.where("n > 0").groupBy("number").agg(F.min("doc_id").alias("first"))
    first = first.join(roots, F.col("number") == F.col("node"), "left").withColumn("root", F.coalesce("root", "number"))
    least = first.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = first.join(least, "root").select("number", "component_id")
    alone = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return numbered.join(groups, "number", "left").select("doc_id", F.col("n").alias("n_shingles"), alone.alias("component_id"))


def one_of_each_group(documents: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """The documents without near copies: of each group (see :func:`near_copy_groups`) the one with the smallest ``doc_id`` stays.

    All columns stay. Documents without shingles or without an id stay too. Repeated rows of one text and id become one; rows of different
    texts that share an id stay or go together.
    """
    groups = near_copy_groups(documents, percent, length)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("times")).checkpoint()
    kept = documents.join(first.where("times = 1"), "doc_id", "left_semi")
    if not first.where("times > 1").isEmpty():
        kept = kept.union(documents.join(first.where("times > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(documents.columns).union(documents.where("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the size of its shingle set and the first document of its group of near copies."""
    return near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
