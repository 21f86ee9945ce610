"""Words of whole text columns, found with array operations instead of a loop per word.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, or other than the bytes that a scanner is given.
A-Z count as a-z. Each word gets a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are scanned together up to this many bytes; a longer text is scanned alone.
BLOCK_BYTES = 1 << 21
#: Words are hashed together if they span at most so many bytes, which need 40 times the memory meanwhile.
HASHED_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words in reading order: row of the text, byte range in ``data`` and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def text(self, index: int) -> str:
        return self.data[self.start[index] : self.end[index]].tobytes().decode("utf-8", "replace")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal inputs stay equal and others look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    if body is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold at most ``limit`` bytes together."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def _powers(count: int, base: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, dtype=np.uint64)
    if count:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordScanner:
    """Scans columns of texts; keeps the power tables of its hash between calls."""

    def __init__(self, between: np.ndarray = _SPACE) -> None:
        """``between`` has, for each of the 256 bytes, whether it stands between words."""
        self._between = between
        self._up = self._down = np.zeros(0, dtype=np.uint64)

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
        """For each block of rows: its first row, the row after its last, its words (rows count from 0 there)."""
        data, offsets = text_bytes(texts)
        for first, last in row_blocks(offsets):
            yield first, last, self._words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~self._between[data]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
        begins[cuts] |= inside[1:-1][cuts]
        stops[cuts - 1] |= inside[1:-1][cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        lower = _LOWER[data]
        hashes, first = np.zeros(len(start), dtype=np.uint64), 0
        while first < len(start):
            base = start[first]
            last = max(int(np.searchsorted(end, base + HASHED_BYTES, side="right")), first + 1)
            hashes[first:last] = self._hashes(lower[base : end[last - 1]], start[first:last] - base, end[first:last] - base)
            first = last
        row = np.searchsorted(offsets, start, side="right") - 1
        return Words(row, start, end, hashes, lower)

    def _hashes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words between ``start`` and ``end``; a word's place in ``data`` makes no difference."""
        if len(data) >= len(self._up):
            size = max(len(data), HASHED_BYTES) + 1
            self._up, self._down = _powers(size, _BASE), _powers(size, pow(_BASE, -1, 2**64))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)], out=sums[1:])
        return mixed((sums[end] - sums[start]) * self._down[start])


class WordValues:
    """Values of distinct words, computed once and kept while they are few enough."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 400_000) -> None:
        self._compute, self._limit = compute, limit
        self._hashes, self._values = np.zeros(0, dtype=np.uint64), None  # ascending hashes, and a row of values for each

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the distinct words' values, and for each word the number of its row."""
        distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self._hashes) > self._limit:
            self._hashes, self._values = np.zeros(0, dtype=np.uint64), None
        place = np.searchsorted(self._hashes, distinct)
        new = np.flatnonzero(np.searchsorted(self._hashes, distinct, side="right") == place)
        if len(new) or self._values is None:
            found = self._compute([words.text(first[i]) for i in new])
            self._values = found if self._values is None else np.insert(self._values, place[new], found, axis=0)
            self._hashes = np.insert(self._hashes, place[new], distinct[new])
            place = np.searchsorted(self._hashes, distinct)
        return self._values[place], inverse
