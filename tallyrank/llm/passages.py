"""Passages of a fixed length that stand in several places of a corpus.

A text is a sequence of units, bytes or words; a window is ``length`` units in a row.
The smallest hash among a window's short grams is its anchor. Equal windows have equal
anchors wherever they stand, so only texts around equal anchors need comparing. Windows
in a row with one anchor form a segment. Most segments are unique or equal as a whole,
which their hashes tell. Where different segments share an anchor, ``match`` compares
their contents. Anchors with very many different segments, around a line that stands
everywhere, are settled window by window from hashes instead, at any size exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyrank.llm.blocks import Block, RangeHash, blocks, mix
from tallyrank.operators.layout import scratch_path, write_table

#: Anchors with more different segments than this are settled by window hashes.
CROWD = 1000


@dataclass(frozen=True)
class Windows:
    """What counts as a passage. ``within``: whether a repeat inside one document counts."""

    unit: str
    length: int
    gram: int
    within: bool

    def units(self, block: Block) -> tuple[RangeHash, np.ndarray]:
        """Range hashes over the block's units, and the rows' offsets in them."""
        if self.unit == "byte":
            return block.bytes_hash, block.offsets
        return RangeHash(block.word_hashes), block.word_offsets

    def later(self, key: np.ndarray, doc: np.ndarray, mark: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which of these places come after another one with the same key."""
        order = np.lexsort((start, mark, doc, key))
        new = np.ones(len(key), dtype=bool)
        new[1:] = key[order][1:] != key[order][:-1]
        first = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(key) else order
        out = np.zeros(len(key), dtype=bool)
        out[order] = doc[order] > doc[first]
        if self.within:
            out[order] |= (doc[order] == doc[first]) & ((mark[order] != mark[first]) | (start[order] > start[first]))
        return out

    def content(self, block: Block, row: int, start: int, end: int) -> bytes:
        if self.unit == "byte":
            return block.data[block.offsets[row] + start : block.offsets[row] + end].tobytes()
        return block.word_hashes[block.word_offsets[row] + start : block.word_offsets[row] + end].tobytes()


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    full[: len(values)] = values
    tiles = full.reshape(-1, width)
    before = np.minimum.accumulate(tiles, axis=1).ravel()
    after = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def segments(hashes: RangeHash, offsets: np.ndarray, w: Windows) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, row, first window and number of windows of every segment."""
    total = int(offsets[-1])
    if total < w.length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    at = np.arange(total - w.gram + 1)
    gram = hashes.of(at, at + w.gram)
    place = np.uint64((1 << 28) - 1)
    anchor = (_smallest((gram & ~place) | (at.astype(np.uint64) & place), w.length - w.gram + 1) & place).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    valid = np.arange(len(anchor)) + w.length <= offsets[rows + 1]
    new = np.ones(len(anchor) + 1, dtype=bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1]) | (valid[1:] != valid[:-1])
    edge = np.flatnonzero(new)
    first, last = edge[:-1][valid[edge[:-1]]], edge[1:][valid[edge[:-1]]]
    return gram[anchor[first]], hashes.of(first, last + w.length - 1), rows[first], first - offsets[rows[first]], last - first


PLACE = "doc_id long, mark long, start int, n int"
_COLUMNS = ["doc_id", "mark", "start", "n"]


def _occurrences(docs: DataFrame, w: Windows) -> DataFrame:
    """Segments of (doc_id, mark, text), ``seen`` if an earlier one of the same batch equals it.

    Those need no further comparison. They get an anchor of their own, which spreads them, so
    a passage in every document meets its equals about once for each batch.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for block in blocks(batch.column(2)):
                anchor, seg, rows, start, n = segments(*w.units(block), w)
                doc, mark = ids[block.first_row + rows], marks[block.first_row + rows]
                seen = w.later(seg, doc, mark, start)
                anchor[seen] = mix(seg[seen] + mix(start[seen].astype(np.uint64) + mark[seen].view(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(seg.view(np.int64)), pa.array(doc), pa.array(mark), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(seen)],
                    ["anchor", "seg", *_COLUMNS, "seen"])

    return docs.mapInArrow(run, f"anchor long, seg long, {PLACE}, seen boolean")


def _contents(docs: DataFrame, wanted: DataFrame, w: Windows) -> DataFrame:
    """Adds what the wanted segments hold: their content, or for crowded anchors the hash of each window.

    Rows with neither are windows that an earlier one of the same batch settles.
    """
    lists = wanted.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("anchor", "start", "n", "crowded")).alias("want"))
    texts = docs.join(lists, ["doc_id", "mark"]).select("doc_id", "mark", "text", "want")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", *_COLUMNS, "content", "hash"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]
        for batch in batches:
            ids, marks = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            out: list[tuple] = []
            single = [np.zeros((4, 0), dtype=np.int64)]
            for block in blocks(batch.column(2)):
                hashes, offsets = w.units(block)
                for row in range(block.rows):
                    doc, mark = ids[block.first_row + row], marks[block.first_row + row]
                    for x in batch.column(3)[block.first_row + row].as_py():
                        start, n = x["start"], x["n"]
                        if x["crowded"]:
                            at = offsets[row] + start + np.arange(n)
                            hash_ = hashes.of(at, at + w.length).view(np.int64)
                            single.append(np.stack([hash_, np.full(n, doc), np.full(n, mark), start + np.arange(n)]))
                        else:
                            out.append((x["anchor"], doc, mark, start, n, w.content(block, row, start, start + n + w.length - 1), None))
            hash_, doc, mark, start = np.concatenate(single, axis=1)
            again = w.later(hash_, doc, mark, start)
            runs = intervals(doc[again], mark[again], start[again])
            out += [(None, *x, None, None) for x in runs.itertuples(index=False)]
            out += [(None, *x, 1, None, h) for h, *x in np.stack([hash_, doc, mark, start])[:, ~again].T.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 7, kinds)], names)

    return texts.mapInArrow(run, f"anchor long, {PLACE}, content binary, hash long")


def repeated(docs: DataFrame, w: Windows, match: Callable[[pd.DataFrame], pd.DataFrame], shard: int = 4000) -> DataFrame:
    """Windows that also start earlier in the corpus: (doc_id, mark, start, n), n windows in a row.

    ``docs`` has doc_id, mark and text; earlier means a smaller doc_id or, if ``w.within``, the same
    and an earlier start. ``match`` gets about ``shard`` segments a call, as (doc_id, mark, start, n, content) and returns
    those of their windows that start earlier in another of them, as (doc_id, mark, start, n).
    """
    spark = docs.sparkSession
    by_seg, by_anchor = Window.partitionBy("anchor", "seg"), Window.partitionBy("anchor")
    place = F.struct("doc_id", "mark", "start")
    found = _occurrences(docs, w).repartition("anchor")
    found = found.withColumn("first", F.min(place).over(by_seg)).withColumn("one", F.min("seg").over(by_anchor)).withColumn("two", F.max("seg").over(by_anchor))
    later = F.col("seen") | ((place > F.col("first")) if w.within else (F.col("doc_id") > F.col("first.doc_id")))
    alone = (place == F.col("first")) & (F.col("one") != F.col("two"))
    found = found.select("anchor", "seg", *_COLUMNS, later.alias("later"), alone.alias("alone"), (F.col("one") != F.col("two")).alias("mixed"), F.col("first.doc_id").alias("first_doc"))
    # Without repeats inside a document, each place of the first document is open.
    open_ = ~F.col("later") & (F.col("alone") if w.within else F.col("mixed"))
    found = write_table(found.where(F.col("later") | open_).withColumn("open", open_).drop("alone", "mixed", "first_doc"), scratch_path(spark, "segments"))

    sizes = found.where("open").groupBy("anchor").agg(F.count("*").alias("size"))
    wanted = found.where("open").join(sizes, "anchor").withColumn("crowded", F.col("size") > CROWD)
    held = write_table(_contents(docs, wanted, w), scratch_path(spark, "contents"))
    parts = max(1, held.where("content is not null").count() // shard)
    matched = held.where("content is not null").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(parts))).groupBy("shard").applyInPandas(match, PLACE)

    single = held.where("hash is not null")
    least = single.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    hit = (place > F.col("first")) if w.within else (F.col("doc_id") > F.col("first.doc_id"))
    crowded = single.join(least, "hash").where(hit).select(*_COLUMNS)
    settled = held.where("content is null and hash is null").select(*_COLUMNS)
    return found.where("later").select(*_COLUMNS).unionByName(matched).unionByName(crowded).unionByName(settled)


def marked(docs: DataFrame) -> DataFrame:
    """(doc_id, mark, text) of the rows that can hold or repeat a passage: those with an id and a text. The mark tells texts of one id apart."""
    return docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("mark"), "text")


def with_repeats(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text, spans): every row with the repeated windows of its text, null if there are none."""
    spans = found.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return docs.select("doc_id", F.xxhash64("text").alias("mark"), "text").join(spans, ["doc_id", "mark"], "left").select("doc_id", "text", "spans")


def covered(spans: list[dict] | None, length: int, units: int) -> np.ndarray:
    """Which of a text's units lie in one of the windows."""
    change = np.zeros(units + 1, dtype=np.int64)
    for s in spans or ():
        change[s["start"]] += 1
        change[s["start"] + s["n"] + length - 1] -= 1
    return np.cumsum(change[:-1]) > 0


def intervals(doc: np.ndarray, mark: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Single windows as runs of windows in a row."""
    frame = pd.DataFrame({"doc_id": doc, "mark": mark, "start": start}).drop_duplicates().sort_values(["doc_id", "mark", "start"], ignore_index=True)
    new = (frame.doc_id.diff() != 0) | (frame.mark.diff() != 0) | (frame.start.diff() != 1)
    return frame.groupby(new.cumsum()).agg(doc_id=("doc_id", "first"), mark=("mark", "first"), start=("start", "first"), n=("start", "size")).astype({"start": "int32", "n": "int32"})
