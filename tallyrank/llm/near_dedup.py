"""Near-duplicate documents by MinHash, odd sketches and exact set comparison.

A document's set is its distinct word shingles. Documents whose sets are equal form a
class; one of each class goes on. MinHash bands bring similar sets together. The
MinHash samples, folded into a parity bitmap, tell by the population count of an XOR
which candidates can reach the threshold, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.blocks import Block, blocks, mix, ranges
from tallyrank.llm.graph import components
from tallyrank.operators.layout import scratch_path, write_table

#: At a similarity of 0.8 two sets miss each other in all bands about once in two million pairs.
BANDS, ROWS = 48, 6
SAMPLES = BANDS * ROWS
#: Bits of the odd sketch.
BITS = 1024
#: Candidates whose estimate lies this far below the threshold are dropped: over five standard deviations.
MARGIN = 0.14
#: Bits of the parity bitmap over a whole set.
WHOLE = 2048
#: Documents of one bucket are compared in groups of this size.
GROUP = 2048

_draw = np.random.default_rng(7)
_XOR = _draw.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_TIMES = _draw.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SALT = _draw.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)


def shingle_sets(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``n``-word shingles as sorted 52-bit hashes, and the rows' offsets in them.

    A text with fewer words has its whole word sequence as one shingle; without words the set is empty.
    """
    h, offsets = block.word_hashes, block.word_offsets
    counts = np.diff(offsets)
    shingles = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    rows, first = np.repeat(np.arange(block.rows), shingles), ranges(offsets[:-1], shingles)
    value = np.zeros(len(first), dtype=np.uint64)
    for k in range(n):
        inside = first + k < offsets[rows + 1]
        value = mix(value + np.where(inside, h[np.minimum(first + k, len(h) - 1)] + np.uint64(k), np.uint64(0))) if len(h) else value
    keys = np.unique((rows.astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12)))
    return keys & np.uint64((1 << 52) - 1), np.searchsorted(keys >> np.uint64(52), np.arange(block.rows + 1))


def samples(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash samples of non-empty sets: one row a set."""
    out = np.empty((SAMPLES, len(offsets) - 1), dtype=np.uint32)
    x = (hashes >> np.uint64(20)).astype(np.uint32) ^ hashes.astype(np.uint32)
    for i in range(SAMPLES):
        y = (x ^ _XOR[i]) * _TIMES[i]
        out[i] = np.minimum.reduceat(y ^ (y >> np.uint32(15)), offsets[:-1])
    return out.T


def odd_sketches(minhash: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each sample flips one bit, so samples that two sets share cancel in an XOR."""
    bit = mix(minhash.astype(np.uint64) + _SALT) % np.uint64(BITS)
    flat = np.bincount((np.arange(len(minhash))[:, None] * BITS + bit.astype(np.int64)).ravel(), minlength=len(minhash) * BITS)
    return np.packbits((flat & 1).astype(np.uint8).reshape(len(minhash), BITS), axis=1)


def similarity_bits(threshold: float) -> int:
    """The most bits in which the sketches of two sets at ``threshold - MARGIN`` are expected to differ."""
    different = 2 * SAMPLES * (1 - max(0.0, threshold - MARGIN))
    return int(BITS / 2 * (1 - np.exp(-2 * different / BITS)))


def whole_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Parity bitmaps of whole sets. Two of them never differ in more bits than the sets differ in items."""
    sets = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    flat = np.bincount(sets * WHOLE + (hashes % np.uint64(WHOLE)).astype(np.int64), minlength=(len(offsets) - 1) * WHOLE)
    return np.packbits((flat & 1).astype(np.uint8).reshape(-1, WHOLE), axis=1)


SKETCH = "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>, odd binary"


def sketch(docs: DataFrame, n: int = 2) -> DataFrame:
    """Set size, set fingerprint, band hashes and odd sketches (of the samples, then of the set) of each (doc_id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=True):
                hashes, offsets = shingle_sets(block, n)
                counts = np.diff(offsets)
                full = np.flatnonzero(counts)
                odd: list[bytes | None] = [None] * block.rows
                bands: list[np.ndarray | None] = [None] * block.rows
                marks = np.zeros((2, block.rows), dtype=np.uint64)
                if len(full):
                    starts = offsets[:-1][full]
                    low = samples(hashes, np.append(starts, len(hashes)))
                    value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) + np.uint64(1), (len(full), BANDS))
                    for k in range(ROWS):
                        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + low[:, k::ROWS])
                    both = np.hstack([odd_sketches(low), whole_sketches(hashes, np.append(starts, len(hashes)))])
                    for row, own, bits in zip(full, value.view(np.int64), both):
                        bands[row], odd[row] = own, bits.tobytes()
                    marks[0, full], marks[1, full] = np.add.reduceat(mix(hashes), starts), np.add.reduceat(mix(hashes + np.uint64(1 << 60)), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows), pa.array(counts), *map(pa.array, marks.view(np.int64)), pa.array(bands, pa.list_(pa.int64())), pa.array(odd, pa.binary())],
                    ["doc_id", "n_shingles", "set1", "set2", "bands", "odd"])

    return docs.select("doc_id", "text").mapInArrow(run, SKETCH)


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """Full shingle sets: (id, items)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=True):
                hashes, offsets = shingle_sets(block, n)
                items = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.rows), items], ["id", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, items array<long>")


def _close(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach ``threshold`` percent: intersection against union."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    both = pairs.select("a", "b").join(right, "b").join(left, "a")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= threshold * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _across(buckets: DataFrame, threshold: int, nearest: bool) -> DataFrame:
    """Candidate pairs of documents in one bucket but different components.

    ``buckets`` has (band, doc_id, component, odd, n, parts). A bucket of several parts is compared
    part against part, each pair of parts by itself, so a comparison holds at most about two
    parts. Only pairs that both odd sketches leave possible are returned; ``nearest`` keeps each
    document's closest partner, whose links merge most components before the rest is listed.
    """
    most, share = similarity_bits(threshold / 100), (100 - threshold) / (100 + threshold)

    def bucket(bits: np.ndarray, ids: np.ndarray, group: np.ndarray, n: np.ndarray, here: np.ndarray, there: np.ndarray) -> Iterator[np.ndarray]:
        others = np.flatnonzero(there)
        for i in np.flatnonzero(here):
            rest = others[(group[others] != group[i]) & ((ids[others] > ids[i]) | ~here[others])]
            far = np.bitwise_count(bits[rest] ^ bits[i])
            whole = far[:, BITS // 64 :].sum(axis=1, dtype=np.int64)
            fits = (far[:, : BITS // 64].sum(axis=1, dtype=np.int64) <= most) & (whole <= share * (n[rest] + n[i]))
            hit = rest[fits]
            if nearest and len(hit):
                hit = hit[[whole[fits].argmin()]]
            yield np.column_stack([np.minimum(ids[hit], ids[i]), np.maximum(ids[hit], ids[i])])

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["band", "left", "right"], ignore_index=True)
        bits = np.frombuffer(b"".join(pdf.odd), dtype=np.uint64).reshape(len(pdf), -1)
        ids, group, n, part, left, right, band = (pdf[c].to_numpy() for c in ("doc_id", "component", "n", "part", "left", "right", "band"))
        cuts = np.flatnonzero((np.diff(band) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0)) + 1
        out = [np.empty((0, 2), np.int64)]
        for a, b in zip([0, *cuts], [*cuts, len(pdf)]):
            own = slice(a, b)
            out += bucket(bits[own], ids[own], group[own], n[own], part[own] == left[a], part[own] == right[a])
        return pd.DataFrame(np.unique(np.concatenate(out), axis=0), columns=["a", "b"])

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = buckets.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    dealt = dealt.withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))
    shards = max(1, buckets.count() // (4 * GROUP))
    return dealt.groupBy(F.pmod(F.xxhash64("band", "left", "right"), F.lit(shards)).alias("shard")).applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, n: int = 2, threshold: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets reach ``threshold`` percent similarity.

    ``docs`` has doc_id and text. Returns doc_id, n_shingles, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (the document is that one), one row per input row.
    Texts without words (null and empty too) link with nothing; so do rows without a doc_id,
    which are kept. Rows that share a doc_id share its component.
    """
    spark = docs.sparkSession
    keep = lambda df, name: write_table(df, scratch_path(spark, name))
    rows = keep(sketch(docs, n), "sketches")
    full = rows.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("set1", "set2").agg(F.min(F.struct("doc_id", "bands", "odd", "n_shingles")).alias("r"))
    members = full.select("doc_id", "set1", "set2").join(classes.select("set1", "set2", F.col("r.doc_id").alias("b")), ["set1", "set2"])
    copies = members.where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")

    # Buckets of one are of no use; the others keep their smallest id as centre.
    banded = classes.select(F.col("r.doc_id").alias("doc_id"), F.explode("r.bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("*").alias("size")).where("size > 1")
    buckets = keep(banded.join(sizes, "band"), "buckets")
    wanted = buckets.select(F.col("doc_id").alias("id")).distinct()
    texts = docs.join(wanted, docs["doc_id"] == wanted["id"], "left_semi").select("doc_id", "text")
    sets = keep(_sets(texts, n).groupBy("id").agg(F.first("items").alias("items")), "sets")

    star = buckets.where("doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = keep(_close(star, sets, threshold), "links")
    found = components(links)
    odd = classes.select(F.col("r.doc_id").alias("doc_id"), F.col("r.odd").alias("odd"), F.col("r.n_shingles").alias("n"))
    for nearest in (True, False):
        grouped = buckets.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        mixed = grouped.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("size")).where("lo < hi")
        mixed = mixed.select("band", F.ceil(F.col("size") / GROUP).alias("parts"))
        rest = keep(grouped.join(mixed, "band").join(odd, "doc_id").select("band", "doc_id", "component", "odd", "n", "parts"), "mixed")
        more = _close(_across(rest, threshold, nearest), sets, threshold)
        known = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
        found = components(known.unionByName(more) if nearest else known.unionByName(more).unionByName(copies))

    out = rows.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, n: int = 5, threshold: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns; of rows that share a kept id and are exact repeats, one."""
    kept_id = "kept_" + max(docs.columns, key=len)  # longer than any column, so no column has it
    kept = near_duplicates(docs, n, threshold).where("kept").select(F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept[kept_id]), "left_semi").distinct()
