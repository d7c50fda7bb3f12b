"""Repeated byte strings, found by merging Burrows-Wheeler transforms.

Every shard of texts has a transform of its own. To merge them, an interleaving of their
rows is refined: after k passes it orders all rows by their first k * STEP bytes, though no
suffix is ever compared or sorted again. Rows that are still together when 100 bytes are
reached have that prefix in common; such an interval is a string that occurs several times.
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

LENGTH = 100
STRINGS = Windows("byte", LENGTH, 32, within=True)
#: Transforms that one merge takes in.
PARTS = 2
#: Bytes that one pass of a merge takes in; the transforms hold as many for each row. Divides LENGTH.
STEP = 5


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of texts that end in a zero each; bytes count from 1.

    The transform holds the STEP symbols before each suffix, packed into one number.
    """
    symbols = np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = symbols + np.uint8(1)  # UTF-8 never holds the byte 255
    symbols[ends] = 0
    rank, done = symbols.astype(np.int64), 1
    rank[ends] = np.arange(len(ends))  # every end is a symbol of its own
    rank[symbols > 0] += len(ends)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-done] = rank[done:]
        ahead[left < done] = 0
        keys = rank * (rank.max() + 1) + ahead
        order = np.argsort(keys)
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank[order] = new
        done *= 2
        if new[-1] == len(new) - 1:
            before = np.zeros(len(symbols), dtype=np.int64)
            for k in range(STEP, 0, -1):
                before = before << 8 | np.roll(symbols, k)
            return order, before[order]


def merge(columns: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleaving of the shards' rows by their first ``depth`` symbols, and the group of equal ones that each row is in.

    ``depth`` is a multiple of STEP. Rows that reach past the end of their text have no meaningful group.
    """
    source = np.repeat(np.arange(len(columns), dtype=np.uint8), [len(c) for c in columns])
    steps, ranks, counts = np.unique(np.concatenate(columns), return_inverse=True, return_counts=True)
    ranks = ranks.astype(np.uint16 if len(steps) <= 1 << 16 else np.int32)  # two bytes sort in linear time
    columns = np.split(ranks, np.cumsum([len(c) for c in columns])[:-1])
    starts = np.cumsum(counts) - counts
    group = np.zeros(len(source), dtype=np.int32)
    last = np.empty_like(ranks)
    new = np.empty(len(source), dtype=bool)
    for _ in range(depth // STEP):
        for k, column in enumerate(columns):
            last[source == k] = column
        order = np.argsort(last, kind="stable")
        old = group[order]
        np.not_equal(old[1:], old[:-1], out=new[1:])
        new[starts] = True
        np.cumsum(new, out=group)
        source = source[order]
    return source, group


def match(shard: pd.DataFrame) -> pd.DataFrame:
    """Windows of the segments that also start earlier, by (doc_id, mark, start), in another of them."""
    shard = shard.sort_values(["doc_id", "mark", "start"], ignore_index=True)
    pieces = [np.arange(k, len(shard), PARTS) for k in range(min(PARTS, len(shard)))]
    built = [transform([shard.content[i] for i in own]) for own in pieces]
    source, group = merge([column for _, column in built], LENGTH)
    text, offset = np.empty(len(source), np.int64), np.empty(len(source), np.int64)
    sizes = shard.content.str.len().to_numpy()
    for k, (own, (order, _)) in enumerate(zip(pieces, built)):
        begin = np.cumsum(sizes[own] + 1) - sizes[own] - 1
        which = np.searchsorted(begin, order, side="right") - 1
        text[source == k], offset[source == k] = own[which], order - begin[which]
    whole = np.flatnonzero(offset + LENGTH <= sizes[text])  # a row that reaches past its text is no window
    text, offset, group = text[whole], offset[whole], group[whole]
    doc, mark, start = (shard[c].to_numpy()[text] for c in ("doc_id", "mark", "start"))
    start = start + offset
    again = STRINGS.later(group, doc, mark, start)  # one place may lie in two segments
    return intervals(doc[again], mark[again], start[again])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Texts without the bytes that 100-byte strings with an earlier occurrence cover.

    ``docs`` has doc_id and text. Earlier means in a smaller doc_id, or before in the same text.
    Returns, for each row, doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept_sha256`` of
    the remaining bytes. A null text is empty. Rows without a doc_id keep all their bytes and take
    none from others; of different texts with one id, the order of their hashes decides.
    """
    found = repeated(marked(docs), STRINGS, match, shard=1000)  # short arrays stay in cache while merging

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block in blocks(batch.column(1)):
                for row in range(block.rows):
                    data = block.data[block.offsets[row] : block.offsets[row + 1]]
                    gone = covered(batch.column(2)[block.first_row + row].as_py(), LENGTH, len(data))
                    runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                    out.append((len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*out))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_repeats(docs, found).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
