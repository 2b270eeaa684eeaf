"""Vectorised access to the words of Arrow text columns.

A batch of texts is read as one UTF-8 buffer with row offsets. Words are maximal runs of word bytes,
never cross a row, and are identified by 64-bit hashes of their bytes with A-Z read as a-z. Every
character class used here is a set of ASCII bytes, so bytes and characters agree on where words end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def white_space() -> np.ndarray:
    """The byte table of words that end at a blank or one of the control characters 9 to 13."""
    table = np.ones(256, dtype=bool)
    table[[0x20, 9, 10, 11, 12, 13]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """The byte table of words made of ASCII letters and digits and of all non-ASCII characters."""
    table = np.zeros(256, dtype=bool)
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        table[ord(first) : ord(last) + 1] = True
    table[0x80:] = True
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread evenly over all 64."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIXERS[0]
    values = values ^ (values >> np.uint64(27))
    values = values * _MIXERS[1]
    return values ^ (values >> np.uint64(31))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of several texts: byte ranges, and for each text where its words begin and end."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    prefix_sums: np.ndarray
    inverse: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word (of all of it, if shorter)."""
        ends = np.minimum(self.ends, self.starts + length)
        return mixed((self.prefix_sums[ends] - self.prefix_sums[self.starts]) * self.inverse[self.starts])


class WordReader:
    """Finds and hashes the words of texts, given which bytes belong to words."""

    def __init__(self, word_bytes: np.ndarray):
        self.word_bytes = word_bytes
        codes = np.arange(256, dtype=np.uint64)
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
        self.values = mixed((codes + np.uint64(1)) * np.uint64(_STEP))
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _reserve(self, length: int) -> None:
        if len(self.powers) <= length:
            size = max(length + 1, SLICE_BYTES + 1)
            for name, factor in (("powers", _STEP), ("inverse", pow(_STEP, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``rows[i]`` is the first word of text i."""
        size = len(data)
        self._reserve(size)
        inside = self.word_bytes[data]
        before, after = np.zeros(size, bool), np.zeros(size, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < size]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:size], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverse[starts])
        return Words(starts, ends, np.searchsorted(starts, offsets), hashes, sums, self.inverse)


def sliced_words(reader: WordReader, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """For each slice of a text column: its first and last row, its bytes and its words."""
    data, offsets = text_buffer(column)
    for first, last in row_slices(offsets):
        part = data[offsets[first] : offsets[last]]
        yield first, last, part, reader.read(part, offsets[first : last + 1] - offsets[first])


def joined_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_STEP) + hashes[i : i + count]
    return mixed(total)
