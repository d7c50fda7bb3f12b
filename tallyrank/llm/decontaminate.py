"""Benchmark passages in documents, by SimHash of item-sized windows.

Every window of an item's length gets a 64-bit SimHash of its words. The bits are cut
into four blocks; a window within the radius of an item differs from it in at most a
quarter of the radius in some block, so a table of block values finds every such pair.
An exact similarity over weighted five-word shingles then decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.blocks import blocks, mix

SHINGLE = 5
#: Windows and items whose SimHashes differ in more bits are no candidates. One changed word in fifty moves about four bits.
RADIUS = 15
#: Items of one pass over the documents; this bounds what is sent to the tasks.
PASS_ITEMS = 4096


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles starting at each word, for ``len(words) - 4`` words."""
    value = np.zeros(max(0, len(words) - SHINGLE + 1), dtype=np.uint64)
    for k in range(SHINGLE):
        value = mix(value + words[k : k + len(value)] + np.uint64(k))
    return value


def bit_sums(words: np.ndarray) -> np.ndarray:
    """Running sums of +1 or -1 for each of 64 bits of the word hashes, one row before each word and one at the end."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def simhash(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


class Items:
    """Benchmark items of one pass, with the block tables over their fingerprints."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.words, self.shingles = [], [], []
        for key, block in ((i, b) for i, t in zip(ids, texts) for b in blocks(pa.array([t]), lower=True)):
            if len(block.word_hashes) >= SHINGLE:
                self.ids.append(key)
                self.words.append(len(block.word_hashes))
                self.shingles.append(shingles(block.word_hashes))
                self.marks = getattr(self, "marks", []) + [simhash(bit_sums(block.word_hashes)[-1:])[0]]
        self.marks = np.array(getattr(self, "marks", []), dtype=np.uint64)
        self.all = np.unique(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]))
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        self.least = min(map(len, self.shingles), default=0)
        self.lengths = np.array(self.words)
        near = [0, *(sum(1 << b for b in some) for k in range(1, RADIUS // 4 + 1) for some in combinations(range(16), k))]
        near = np.array(near, dtype=np.uint16)
        self.tables = []
        for values in self.marks.view(np.uint16).reshape(-1, 4).T:
            keys, owner = (values[:, None] ^ near).ravel(), np.repeat(np.arange(len(values)), len(near))
            order = np.argsort(keys, kind="stable")
            self.tables.append((np.searchsorted(keys[order], np.arange((1 << 16) + 1)), owner[order]))

    def within(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item) whose fingerprints differ in at most RADIUS bits."""
        pairs = []
        for (first, owner), values in zip(self.tables, marks.view(np.uint16).reshape(-1, 4).T):
            n = first[values.astype(np.int64) + 1] - first[values]
            at = np.repeat(first[values] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            pairs.append(np.repeat(np.arange(len(marks)), n) * len(self.marks) + owner[at])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.marks)))
        near = np.bitwise_count(marks[window] ^ self.marks[item]) <= RADIUS
        return window[near], item[near]


def leaks(words: np.ndarray, items: Items, threshold: float) -> list[tuple[int, float, int, int]]:
    """The best window of each item in one document: (item, similarity, first word, words)."""
    own = shingles(words)
    known = np.flatnonzero(np.isin(own, items.all))
    if len(known) < threshold * items.least or not len(known):
        return []
    best: dict[int, tuple[float, int, int]] = {}
    sums = bit_sums(words)
    for length in np.unique(items.lengths):
        size = min(int(length), len(words))
        # A window without any item's shingle has similarity 0.
        touched = np.zeros(len(words) - size + 2, dtype=np.int64)
        np.add.at(touched, np.clip(known - (size - SHINGLE), 0, len(touched) - 1), 1)
        np.add.at(touched, np.clip(known + 1, 0, len(touched) - 1), -1)
        starts = np.flatnonzero(np.cumsum(touched)[:-1] > 0)
        window, item = items.within(simhash(sums[starts + size] - sums[starts]))
        fits = items.lengths[item] == length
        for k in np.unique(item[fits]):
            begin, counts, n = starts[window[fits & (item == k)]], items.counts[k], size - SHINGLE + 1
            hits = np.concatenate([[0], np.cumsum(np.isin(own, items.shingles[k]))])
            most = np.minimum(hits[begin + n] - hits[begin], len(items.shingles[k]))
            for at in np.argsort(-most, kind="stable"):
                total = n + len(items.shingles[k])
                if most[at] < threshold * (total - most[at]) or (k in best and most[at] / (total - most[at]) <= best[k][0]):
                    break
                shared = sum((Counter(own[begin[at] : begin[at] + n].tolist()) & counts).values())
                value = shared / (total - shared)
                if value >= threshold and value > best.get(k, (0,))[0]:
                    best[k] = (value, int(begin[at]), size)
    return [(items.ids[k], *found) for k, found in sorted(best.items())]


LEAK = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def _passes(benchmark: DataFrame) -> Iterator[Broadcast[Items]]:
    """The items of (item_id, text), in parts of at most about PASS_ITEMS."""
    rows = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-rows.count() // (PASS_ITEMS * 3 // 4)))
    for k in range(passes):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Items([r.item_id for r in part], [r.text for r in part]))


def _leaks_of(texts: pa.Array, items: Items, threshold: float) -> Iterator[tuple[int, list[tuple[int, float, int, int]]]]:
    """The leaks of each text that may have some, with its row."""
    for block in blocks(texts, lower=True) if items.ids else ():
        hashes, offsets = block.word_hashes, block.word_offsets
        hit = np.isin(shingles(hashes), items.all)
        for row in np.unique(block.word_rows[: len(hit)][hit]):
            yield block.first_row + int(row), leaks(hashes[offsets[row] : offsets[row + 1]], items, threshold)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, one row for each document and item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Letters A-Z compare in lower
    case; a shingle weighs as often as it occurs. ``similarity`` belongs to the item's best
    window, the first of equal ones. Items of fewer than five words identify nothing and are
    passed over, as are null texts. Repeated rows give repeated results. A benchmark of more
    than PASS_ITEMS items takes several passes over the documents.
    """
    found = []
    for shared in _passes(benchmark):

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [(batch.column(0)[row].as_py(), *x) for row, own in _leaks_of(batch.column(1), shared.value, threshold) for x in own]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) if i != 0 else pa.array(c, pa.int64()) for i, c in enumerate(zip(*out))], ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found.append(docs.select("doc_id", "text").mapInArrow(run, LEAK))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    for shared in _passes(benchmark):

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for row, own in _leaks_of(batch.column("text"), shared.value, threshold):
                    clean[row] = not own
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
