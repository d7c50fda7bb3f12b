"""Draws the documents that look most like a target corpus, by importance weights of hashed word runs.

A run of words counts for as much as it is more frequent in the target than in the documents. Noise
that depends only on the doc_id turns the weights into a random draw in which every document has a
chance according to its weight, and which reruns repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from math import floor, log
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.layout import scratch_path, write_table

#: A-Z in lower case, other ASCII characters than letters and digits as a space. Bytes of longer characters stay.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def run_pattern(longest: int) -> regex.Pattern:
    """Matches at the space before every word. Its groups are the runs of ``longest`` words to one word from there."""
    runs = rb"([^ ]++)"
    for _ in range(longest - 1):
        runs = rb"(" + runs + rb"(?: [^ ]++)?)"
    return regex.compile(rb" (?=" + runs + rb")")


def run_buckets(text: bytes, pattern: regex.Pattern, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Words of a text, and the bucket of each of its runs of 1 to ``longest`` words."""
    words = text.translate(_PLAIN).split()
    found = pattern.finditer(b" " + b" ".join(words), overlapped=True)
    codes = np.fromiter(map(crc32, chain.from_iterable(map(methodcaller("groups"), found))), np.uint32, len(words) * longest).reshape(-1, longest)
    # The last words have no longer runs: there the pattern repeats the longest one that fits.
    whole = np.arange(len(words))[:, None] + np.arange(longest, 0, -1) <= len(words)
    return len(words), codes[whole] % buckets


def word_runs(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, runs) of (doc_id, text); ``runs`` holds the buckets as little-endian unsigned 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = run_pattern(longest)
        for batch in batches:
            found = [run_buckets(t.as_buffer().to_pybytes() if t.is_valid else b"", pattern, longest, buckets) for t in batch.column(1).cast(pa.large_binary())]
            columns = [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([b.astype("<u4").tobytes() for _, b in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, runs binary")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """Runs in each bucket. Each task sums up its own rows, and ``buckets`` numbers reach the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u4"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much each bucket is more frequent in the target: 1000 times the log ratio, every bucket counted once more than found."""
    size, s_all, t_all = len(raw), int(raw.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)))) for s, t in zip(raw.tolist(), target.tolist())], dtype=np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per document; the weight is the floored mean gain of its word runs, or 0 without any."""
    runs = write_table(word_runs(docs, longest, buckets), scratch_path(docs.sparkSession, "word-runs"))
    wanted = word_runs(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), longest, buckets)
    gain = gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), "<u4") for value in batch.column(2)]
            weights = [int(gain[b].sum()) // len(b) if len(b) else 0 for b in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return runs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """Draws ``percent`` of the documents of at least ``least_words`` words, in proportion to their importance.

    ``docs`` has doc_id and text, ``target`` has text. Returns doc_id, n_features, weight, score and rank
    per document; documents that are not drawn have no rank. Null texts have no words. A document without
    a doc_id has no score and is never drawn. With an empty target all weights still follow its (no) counts.
    """
    weights = importance_weights(docs, target, longest, buckets)
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / float(1 << 32))))
    scored = write_table(weights.withColumn("score", score), scratch_path(docs.sparkSession, "scores"))
    able = F.col("n_words") >= least_words
    # Scores are whole numbers in a narrow range, so this table stays small however many documents there are.
    levels = scored.where(able & F.col("score").isNotNull()).groupBy("score").agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.select("score", above.alias("above"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", able).orderBy("doc_id"))
    ranked = scored.join(F.broadcast(levels), "score", "left").withColumn("rank", F.when(able, place))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
