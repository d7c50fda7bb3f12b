"""Whole texts as flat byte arrays, for vectorised word and byte work inside tasks.

A block is a run of rows of one Arrow batch, small enough for its arrays to stay
in cache; a row is never split. Words are the maximal runs of bytes outside
``0x20`` and ``0x09-0x0D``. These bytes never occur inside a multi-byte UTF-8
character, so words can be found without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
MAX_ROWS = 1 << 12

#: Which bytes belong to words.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {m: np.ones(1, dtype=np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i < n, kept for later calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class RangeHash:
    """64-bit hashes of any ranges of a sequence of codes, from one prefix sum.

    Equal ranges have equal hashes wherever they stand; different ranges collide
    with a probability of about 2^-64 per pair.
    """

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(_MULTIPLIER, len(codes)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = powers(_INVERSE, len(self.sums))[starts]
        return mix((self.sums[ends] - self.sums[starts]) * back + (ends - starts).astype(np.uint64))


class Block:
    """Consecutive rows of a batch: ``data`` holds their bytes, row i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int, in_word: np.ndarray = IN_WORD):
        self.data, self.offsets, self.first_row, self.in_word = data, offsets, first_row, in_word

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte start and end of every word, in order; no word spans two rows."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = self.in_word[self.data]
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        starts[cuts] = True
        ends[cuts] = True
        return np.flatnonzero(starts), np.flatnonzero(ends)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def word_rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(self.rows), np.diff(self.word_offsets))

    @cached_property
    def bytes_hash(self) -> RangeHash:
        return RangeHash(_BYTE_CODES[self.data])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.bytes_hash.of(*self.words)

    def row_sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sums a per-word number over each row."""
        sums = np.zeros(len(per_word) + 1, dtype=np.int64)
        np.cumsum(per_word, out=sums[1:])
        return np.diff(sums[self.word_offsets])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, lower: bool = False, in_word: np.ndarray = IN_WORD) -> Iterator[Block]:
    """Cuts a string column into blocks of at most ``limit`` bytes and MAX_ROWS rows, or one longer row. Null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = min(max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1), row + MAX_ROWS)
        part = data[ends[row] : ends[last]]
        yield Block(lower_ascii(part) if lower else part, ends[row : last + 1] - ends[row], row, in_word)
        row = last


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i] .. starts[i] + counts[i] - 1`` for every i, one after another."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)
