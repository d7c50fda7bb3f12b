"""What each of several filters removes, in every order in which they could run.

Each document gets one bit per filter that it fails. Everything an audit reports (removed here,
removed earlier, failing nothing else, average over all orders) follows from the number of
documents per combination of bits, so no order is ever run by itself.

The one filter that compares documents, for repeated texts, runs behind a counting Bloom filter:
texts of which one counter stays at 1 are unique, and only the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyrank.llm.blocks import Block, blocks, mix
from tallyrank.operators.layout import scratch_path, write_table

FILTERS = "ABCDE"
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#$%&*|")] = True
_PAGE_BITS = 1 << 15


def text_failures(block: Block) -> np.ndarray:
    """The filters A to D that each row fails, as bits 0 to 3: few words, few different words, many capitals, symbols."""
    data, ends = block.data, block.offsets[1:]
    count = lambda at: np.diff(np.searchsorted(np.flatnonzero(at), ends), prepend=0)
    words = np.diff(block.word_offsets)
    # Equal words of a row get equal keys, those of different rows don't; the first of each key counts.
    keys = mix(block.word_hashes + block.word_rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    distinct = np.bincount(block.word_rows[order[new]], minlength=block.rows)
    characters = count(data & 0xC0 != 0x80)
    fails = [words < 200, 100 * distinct < 50 * words, 100 * count((data >= 65) & (data <= 90)) > 2 * characters, count(_SYMBOL[data]) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


class RepeatFilter:
    """A counting Bloom filter over text hashes that tells which texts may stand in two rows or more.

    Tasks count the two counters of each of their rows, and the sums are merged. One bit a counter is
    kept: whether it reached 2. The filter has 16 counters a text, up to ``most_counters`` (128 MB
    of bits). With more texts than that allows for, more unique texts pass as possible repeats.
    """

    def __init__(self, hashes: DataFrame, most_counters: int = 1 << 30):
        self.size = min(max(1 << (16 * hashes.count()).bit_length(), _PAGE_BITS), most_counters)
        low = F.lit(self.size - 1)
        slots = F.array(F.col("hash").bitwiseAND(low), F.shiftrightunsigned("hash", 32).bitwiseAND(low))
        counts = hashes.select(F.explode(slots).alias("slot")).groupBy("slot").count().where("count > 1")
        pages = counts.groupBy(F.shiftright("slot", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(_PAGE_BITS - 1))).alias("bits"))
        bits = np.zeros((self.size // _PAGE_BITS, _PAGE_BITS // 8), dtype=np.uint8)
        for page, page_bits in pages.toLocalIterator():
            bits[page] = np.frombuffer(page_bits, dtype=np.uint8)
        self.bits = hashes.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def mark(self, rows: DataFrame) -> DataFrame:
        """Adds ``may_repeat`` to rows with a ``hash``. It is true for every text that stands in two rows."""
        shared, low = self.bits, self.size - 1
        at = rows.columns.index("hash")

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashed = np.asarray(batch.column(at)).view(np.uint64)
                found = np.ones(len(hashed), dtype=bool)
                for slot in (hashed & np.uint64(low), hashed >> np.uint64(32) & np.uint64(low)):
                    found &= shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "may_repeat"])

        return rows.mapInArrow(run, StructType([*rows.schema, StructField("may_repeat", BooleanType())]))


def filter_flags(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) per document: its source, and the filters A to E that it fails as bits 0 to 4.

    E fails for a text that a smaller doc_id has too. Null texts and sources read as empty. Neither
    a row without a doc_id nor a repeated row of one doc_id counts as a repeat.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails = [text_failures(block) for block in blocks(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate(fails or [np.zeros(0, np.int32)]))], ["doc_id", "part", "hash", "fails"])

    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    flags = write_table(texts.mapInArrow(judge, "doc_id long, part string, hash long, fails int"), scratch_path(docs.sparkSession, "filter-flags"))
    repeats = RepeatFilter(flags.select("hash"))
    # Each task folds its copies first, so a text that a third of all rows share makes no hot group.
    firsts = repeats.mark(texts.select("doc_id", "text", "hash")).where("may_repeat").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    joined = repeats.mark(flags).join(firsts.select("doc_id", F.lit(True).alias("first")), "doc_id", "left")
    repeated = F.col("may_repeat") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return joined.select("doc_id", "part", (F.col("fails") + repeated.cast("int") * (1 << len(FILTERS) - 1)).alias("fails"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of each order, per source.

    ``docs`` has doc_id, text and source, ``labels`` has doc_id, quality and toxic (1 or not). One row
    per part, filter_order and step; the filter of a step is the letter at its place. A document that
    repeats in ``labels`` is good or toxic if any of its rows says so. Without documents there are no rows.
    """
    marked = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    counts = filter_flags(docs).join(marked, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    # Until here a row is a document; from here there are at most 32 rows a source.
    steps = counts.select("*", F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order"))
    steps = steps.select("*", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))).alias("step"))
    places = {1 << i: F.instr("filter_order", letter) for i, letter in enumerate(FILTERS)}
    bits = lambda test: sum((F.when(test(place), bit).otherwise(0) for bit, place in places.items()), F.lit(0))
    fails, own, before = F.col("fails"), bits(lambda place: place == F.col("step")), bits(lambda place: place < F.col("step"))
    hit, earlier = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0
    total = lambda test, value="n": F.sum(F.when(test, F.col(value)).otherwise(0)).cast("long")
    orders = F.lit(factorial(len(FILTERS)))
    # A filter removes a document in those orders where it comes first among the filters that the document fails.
    first_in = F.when(hit, F.col("n") * (orders / F.bit_count(fails)).cast("long")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~hit & ~earlier).alias("kept"),
        total(hit & ~earlier).alias("removed"),
        total(hit & earlier).alias("redundant"),
        total(fails == own).alias("unique_fails"),
        total(hit & ~earlier, "quality").alias("good_lost"),
        total(hit & ~earlier, "toxic").alias("toxic_lost"),
        F.sum(first_in).cast("long").alias("shapley"),
    )

