"""Repeated passages of words, found by backward search in FM-indexes.

Each shard's word sequences form a compressed full-text index: their Burrows-Wheeler
transform in a wavelet matrix. Documents are streamed against it from their ends. One
search step for each word keeps the interval of all places that match the next words, up
to the threshold length; an interval that holds an earlier document marks a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyrank.llm.blocks import blocks
from tallyrank.llm.passages import Windows, covered, intervals, marked, repeated, with_repeats

WORDS = 50


class WaveletMatrix:
    """A symbol sequence as one bitmap for each bit of the symbols, with counts before every 64 bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            flags = (symbols >> bit & 1).astype(bool)
            words = np.packbits(np.concatenate([flags, np.zeros(64 - len(flags) % 64, bool)]), bitorder="little").view(np.uint64)
            ones = np.bitwise_count(words).astype(np.int64)
            self.levels.append((bit, words, np.cumsum(ones) - ones, len(flags) - int(flags.sum())))
            symbols = np.concatenate([symbols[~flags], symbols[flags]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the given place."""
        start = np.zeros_like(end)
        for bit, words, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            a, b = (before[x >> 6] + np.bitwise_count(words[x >> 6] & ((np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1))).astype(np.int64) for x in (start, end))
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return end - start


def ranks(symbols: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` symbols; equal beginnings share a rank. The text must end in ``length`` zeros."""
    rank, done = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while done < length:
        step = min(done, length - done)
        ahead = np.concatenate([rank[step:], np.zeros(step, np.int64)])
        rank, done = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)[1].astype(np.int64), done + step
    return rank


class FmIndex:
    """Full-text index over a sequence of symbols from 1 up, with 0 between texts; suffixes are told apart by ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.rank = ranks(symbols, depth)
        self.order = np.argsort(self.rank, kind="stable")
        self.first = np.cumsum(np.bincount(symbols)) - np.bincount(symbols)
        self.last_column = WaveletMatrix(symbols[self.order - 1], max(1, int(symbols.max()).bit_length()))
        groups = self.rank[self.order]
        self.group, self.group_start = groups, np.searchsorted(groups, np.arange(groups[-1] + 2))

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """One step of backward search: where the matches of ``symbol`` and then the old match begin."""
        return self.first[symbol] + self.last_column.rank(symbol, place)


def match(shard: pd.DataFrame) -> pd.DataFrame:
    """Windows of the shard's segments that also stand in a document with a smaller id."""
    texts = [np.frombuffer(c, dtype=np.uint64) for c in shard.content]
    sizes = np.array([len(t) for t in texts])
    names, codes = np.unique(np.concatenate(texts), return_inverse=True)
    symbols = np.zeros(sizes.sum() + len(texts) + WORDS, dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    inside = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)), sizes)
    symbols[inside] = codes + 1
    index = FmIndex(symbols, WORDS)
    owner = np.full(len(symbols), np.iinfo(np.int64).max)
    owner[inside] = np.repeat(shard.doc_id.to_numpy(), sizes)
    earliest = np.minimum.reduceat(owner[index.order], index.group_start[:-1])

    hits, doc = [], shard.doc_id.to_numpy()
    low, high = np.zeros(len(texts), np.int64), np.full(len(texts), len(symbols))
    for step in range(1, sizes.max() + 1):
        live = np.flatnonzero(sizes >= step)
        symbol = symbols[begins[live] + sizes[live] - step]
        low[live] = index.extend(symbol, low[live])
        if step < WORDS:
            high[live] = index.extend(symbol, high[live])
            continue
        # From here on the match is cut back to the threshold length: the whole group of equal beginnings.
        group = index.group[low[live]]
        low[live] = index.group_start[group]
        found = live[earliest[group] < doc[live]]
        hits.append((found, sizes[found] - step))
    at, offset = (np.concatenate(x) for x in zip(*hits))
    return intervals(doc[at], shard.mark.to_numpy()[at], shard.start.to_numpy()[at] + offset)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts without the words that 50-word passages of earlier documents cover.

    ``docs`` has doc_id and text. Returns, for each row, doc_id, n_words, n_removed and
    ``kept_sha256`` of the kept words joined by one space. A null text has no words. Rows without a
    doc_id keep all their words and take none from others; rows of one id are not compared.
    """
    found = repeated(marked(docs), Windows("word", WORDS, 6, within=False), match)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block in blocks(batch.column(1)):
                starts, ends = block.words
                for row in range(block.rows):
                    a, b = block.word_offsets[row : row + 2]
                    gone = covered(batch.column(2)[block.first_row + row].as_py(), WORDS, b - a)
                    kept = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes()
                    if gone.any():
                        base = block.offsets[row]
                        kept = b" ".join(kept[s:e] for s, e in zip((starts[a:b] - base)[~gone], (ends[a:b] - base)[~gone]))
                    else:
                        kept = b" ".join(kept.split())
                    out.append((b - a, int(gone.sum()), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*out))], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return with_repeats(docs, found).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")
