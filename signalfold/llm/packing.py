"""Packing of tokenized documents into fixed-length training sequences with minimum bin slack."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words whose token ids a task remembers.
REMEMBERED_WORDS = 300_000
#: Tokens that are packed together; what a task holds in memory.
GROUP_TOKENS = 2_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _byte_letters() -> dict[int, int]:
    """The printable letter that byte-level vocabularies write for each byte: itself where it is printable in
    Latin-1, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordEncoder(dict):
    """Token ids (little-endian unsigned 32-bit) of texts, remembered word by word.

    It holds for byte-level tokenizers that lower-case, drop blanks and keep a run of letters in one piece.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.normal = self.tokenizer.normalizer.normalize_str
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if not word:
            ids = b""
        elif word.isalpha() and is_normalized("NFC", word):
            piece = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
        elif core != word and core.isalpha():
            ids = self[core] + self[word[len(core) :]]
        else:
            ids = b"".join(array("I", [t.id for t in self.model.tokenize(p)]) for p, _ in self.split(self.normal(word)))
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.whole(text)
        if "\u03a3" in text:  # str.lower() writes a last sigma in another way
            text = self.normal(text)
        return b"".join(map(self.__getitem__, text.lower().replace("\n", " ").split(" ")))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and Python process."""
    return WordEncoder(path)


def best_fill(counts: dict[int, int], lengths: list[int], capacity: int) -> dict[int, int]:
    """How many items of each length to take so that their sum is as near below ``capacity`` as can be.

    ``lengths`` are the keys of ``counts`` in order, none above ``capacity``. The longest item is taken first. Bit s
    of ``reach`` says that others can add up to s; it grows by one length at a time, in lots of 1, 2, 4, ...
    items, until the rest of the window can be filled. The counts follow from walking the lots back.
    """
    taken = defaultdict(int, {lengths[-1]: 1})
    target = capacity - lengths[-1]
    if counts.get(target, 0) > taken[target]:
        taken[target] += 1
        return {k: n for k, n in taken.items() if n}
    reach, lots, mask, full = 1, [], (1 << (target + 1)) - 1, 1 << target
    for at in range(bisect_right(lengths, target) - 1, -1, -1):
        length, lot = lengths[at], 1
        left = counts[length] - taken.get(length, 0)
        while left and lot * length <= target:
            lot = min(lot, left)
            lots.append((length, lot, reach))
            reach |= reach << (lot * length) & mask
            left, lot = left - lot, lot * 2
        if reach & full:
            break
    total = reach.bit_length() - 1
    for length, lot, before in reversed(lots):
        if not before >> total & 1:
            taken[length] += lot
            total -= lot * length
    return {k: n for k, n in taken.items() if n}


def pack(sizes: list[int], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (item, start in it, length) that hold each of the items' tokens once.

    Long items first give whole windows. What a fill leaves open is closed with a part of another item, so only
    the last window can be short; it is cut into sequences whose lengths are powers of two.
    """
    pool: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for item, size in enumerate(sizes):
        start = 0
        while size - start >= capacity:
            yield [(item, start, capacity)]
            start += capacity
        if size > start:
            pool[size - start].append((item, start))
    counts = {k: len(v) for k, v in pool.items()}
    lengths = sorted(counts)

    def take(length: int) -> tuple[int, int]:
        counts[length] -= 1
        if not counts[length]:
            del counts[length], lengths[bisect_left(lengths, length)]
        return pool[length].pop()

    while counts:
        fill = best_fill(counts, lengths, capacity)
        sequence = [(*take(length), length) for length, n in fill.items() for _ in range(n)]
        room = capacity - sum(x[2] for x in sequence)
        if room and counts:
            longest = lengths[-1]
            item, start = take(longest)
            sequence.append((item, start, room))
            rest, room = longest - room, 0
            pool[rest].append((item, start + longest - rest))
            if rest not in counts:
                insort(lengths, rest)
            counts[rest] = counts.get(rest, 0) + 1
        if not room:
            yield sequence
            continue
        left = capacity - room
        while left:
            size = 1 << (left.bit_length() - 1)
            left, part = left - size, []
            while size:
                item, start, length = sequence.pop()
                part.append((item, start, min(size, length)))
                if length > size:
                    sequence.append((item, start + size, length - size))
                size -= part[-1][2]
            yield part


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Token sequences of at most ``capacity`` ids, as one row for each piece of a document.

    A document (``doc_id``, ``text``) is its text's ids followed by ``end_id``; a null or empty text is that id
    alone. A row says where the piece starts in its document, which sequence it belongs to and where it
    begins there; ``ids`` are its ids as little-endian unsigned 32-bit numbers. A sequence has no gaps. Its length is
    ``capacity`` or a power of two. Repeated rows are packed each by itself. Other columns are ignored.

    Each task packs what it reads, ``group_tokens`` at a time, so nothing is shuffled and memory is bounded
    by that group and the longest document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), array("I", [end_id]).tobytes()
        sequence = TaskContext.get().partitionId() << 36
        ids, texts, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in pack([len(t) // 4 for t in texts], capacity):
                offset = 0
                for item, start, length in pieces:
                    part = texts[item][4 * start : 4 * (start + length)]
                    rows.append((ids[item], start, length, part, len(texts[item]) // 4, sequence, offset))
                    offset += length
                sequence += 1
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append(encoder.encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= group_tokens:
                    yield flush()
                    ids, texts, held = [], [], 0
        if texts:
            yield flush()
        encoder.clear()

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens, each piece with a checksum in place of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
