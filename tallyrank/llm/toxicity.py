"""Toxicity of texts, read through disguises such as ``1d10t``, ``i d i o t`` or ``idiooot``.

A disguised word is a noisy copy of a plain one. Its characters span a lattice of
letters they may stand for; the Viterbi path under a character model of the corpus is
the plain word. A classifier over words and word beginnings scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrank.llm.blocks import blocks
from tallyrank.operators.layout import scratch_path, write_table

#: What a character may stand for inside a word.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
#: Words with a stand-in between letters, a letter three times in a row, or single letters with gaps between them.
DISGUISED = re.compile(
    r"(?<![^\W_])(?:[^\W\d_](?:[ ._\-*]{1,2}[^\W\d_]){3,}(?![^\W_])"
    r"|[^\W_]*(?:[^\W\d_]|(?<![^\W_])(?=[0134578@$!|+]{1,2}[^\W\d_]))[0134578@$!|+*]{1,3}[^\W\d_][^\W_]*(?:[0134578@$!|+]+[^\W_]+)*"
    r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*)", re.I)
#: Letters a-z are 1 to 26; 0 is the edge of a word and anything else.
_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[np.arange(97, 123)] = _LETTER[np.arange(65, 91)] = np.arange(1, 27)
#: Words for the classifier: letters and digits, and all bytes of other characters.
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Word beginnings of so many bytes are features beside the whole word.
BEGINNINGS = (4, 5, 6)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each two others, over all texts: an array of 27 x 27 x 27.

    Each task counts its own texts; the sums of at most 19,683 rows reach the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                x = _LETTER[block.data].astype(np.int32)
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27**3) if len(x) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(27**3)
    out[rows.gram.to_numpy(int)] = rows.n
    return out.reshape(27, 27, 27)


def log_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a letter after two others, smoothed by shorter contexts."""
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + 27)
    two = counts.sum(0)
    two = (two + 5 * one) / (two.sum(-1, keepdims=True) + 5)
    return np.log((counts + 5 * two) / (counts.sum(-1, keepdims=True) + 5))


class Restorer:
    """Replaces disguised words by their most likely plain form."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.word = lru_cache(1 << 16)(self._word)

    def _word(self, shown: str) -> str:
        """Viterbi over the lattice; a state is the last two letters."""
        shown = re.sub(r"[ ._\-]", "", shown.lower())
        runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", shown)]
        paths = {(0, 0): (0.0, "")}
        for char, n in runs:
            letters = STANDS_FOR.get(char, char)
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                for letter in letters:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    x, y, value = a, b, score
                    for times in range(1, min(n, 2) + 1):
                        value += self.model[x][y][code]
                        x, y = y, code
                        if value > new.get((x, y), (-np.inf,))[0]:
                            new[x, y] = (value, text + letter * times)
            paths = new
        return max((score + self.model[a][b][0], text) for (a, b), (score, text) in paths.items())[1]

    def __call__(self, text: str) -> str:
        """The text, with the plain form of every disguised word added at its end."""
        found = [self.word(m[0]) for m in DISGUISED.finditer(text)]
        return f"{text} {' '.join(found)}" if found else text


def features(texts: pa.Array, restore: Restorer) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of texts: first row, rows, and the row and hash of every feature occurrence."""
    plain = pa.array([restore(t) if t else "" for t in texts.to_pylist()], pa.large_string())
    for block in blocks(plain, lower=True, in_word=_WORD):
        starts, ends = block.words
        rows, hashes = [block.word_rows], [block.word_hashes]
        for n in BEGINNINGS:
            long = np.flatnonzero(ends - starts > n)
            rows.append(block.word_rows[long])
            hashes.append(block.bytes_hash.of(starts[long], starts[long] + n) ^ np.uint64(n))
        yield block.first_row, block.rows, np.concatenate(rows), np.concatenate(hashes)


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """(id, toxic, text) of at most ``sample`` distinct labelled texts, those of the smallest hashes.

    The choice is made on hashes, so only chosen texts are shuffled. A text is toxic if any of its labels says so.
    """
    docs = docs.where("text is not null").withColumn("id", F.xxhash64("text"))
    known = docs.select("doc_id", "id").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    known = write_table(known.groupBy("id").agg(F.max("toxic").alias("toxic")), scratch_path(docs.sparkSession, "labels"))
    # Hashes are spread evenly: of a large table, the part below this bound holds the sample with near certainty.
    place = F.col("id") / float(1 << 64) + 0.5
    chosen = known.where(place <= 1.2 * sample / max(known.count(), 1)).orderBy("id").limit(sample)
    return docs.join(F.broadcast(chosen), "id").groupBy("id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text"))


def train(docs: DataFrame, labels: DataFrame, model: np.ndarray, sample: int = 20_000, weight: float = 3.0, least: int = 3, share: float = 0.005, clean_cost: float = 5.0, lengths: int = 6) -> tuple[np.ndarray, np.ndarray, float]:
    """Words and beginnings that mark toxic texts: sorted hashes, their probabilities, and that of a text without any.

    At most ``sample`` distinct texts are used. Features are taken greedily: the next one explains the
    most toxic texts that none before it does, so words that merely stand beside a marker are left out.
    It must explain at least ``least`` texts and a ``share`` of all toxic ones, after ``clean_cost`` texts
    are taken off for each clean text that holds it. Features that hardly any clean text holds are markers
    in any case, if toxic texts of ``lengths`` clearly different lengths hold them: near copies of one
    text don't count as evidence for each of its words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(model)
        for batch in batches:
            ids, toxic = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for first, _, rows, hashes in features(batch.column(2), restore):
                pairs = np.unique(np.rec.fromarrays([hashes, rows]))
                at = pairs.f1 + first
                length = np.log(np.bincount(pairs.f1) + 1)[pairs.f1] * 10
                yield pa.RecordBatch.from_arrays([pa.array(pairs.f0.view(np.int64)), pa.array(ids[at]), pa.array(toxic[at].astype(np.int32)), pa.array(length.astype(np.int32))], ["feature", "id", "toxic", "length"])

    spark = docs.sparkSession
    texts = write_table(labelled_texts(docs, labels, sample), scratch_path(spark, "labelled"))
    base = texts.agg(F.avg("toxic")).first()[0] or 0.0
    seen = write_table(texts.repartition(spark.sparkContext.defaultParallelism).mapInArrow(run, "feature long, id long, toxic int, length int"), scratch_path(spark, "features"))
    counts = seen.groupBy("feature").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"), F.count_distinct(F.when(F.col("toxic") == 1, F.col("length"))).alias("lengths")).where(F.col("t") >= least)
    counts = counts.withColumn("p", (F.col("t") + weight * base) / (F.col("n") + weight)).where("p >= 0.5")
    counts = write_table(counts, scratch_path(spark, "markers"))
    certain = counts.where((F.col("lengths") >= lengths) & (F.col("n") - F.col("t") <= 0.02 * F.col("t"))).select("feature", "p").collect()
    pairs = seen.where("toxic = 1").join(counts, "feature").select("feature", "id", "p", (F.col("n") - F.col("t")).alias("clean")).toPandas()
    chosen: dict[int, float] = {}
    least = max(least, share * texts.where("toxic = 1").count())
    while len(pairs):
        gain = pairs.groupby("feature").agg(n=("id", "size"), p=("p", "first"), clean=("clean", "first"))
        gain = gain.assign(worth=gain.n - clean_cost * gain.clean).sort_values(["worth", "p"], ascending=False, kind="stable")
        if gain.worth.iloc[0] < least:
            break
        best = gain.index[0]
        chosen[best] = gain.p.iloc[0]
        pairs = pairs[~pairs.id.isin(pairs.id[pairs.feature == best])]
    chosen = dict(certain) | chosen
    keys = np.array(sorted(chosen), dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([chosen[k] for k in sorted(chosen)])[order], min(base, 0.05)


def _scored(docs: DataFrame, labels: DataFrame, finish: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: StructType | str, **options) -> DataFrame:
    """What ``finish`` makes of each batch of documents and the scores of its rows."""
    model = log_model(letter_counts(docs))
    keys, values, rest = train(docs, labels, model, **options)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(model)
        for batch in batches:
            clean = np.full(batch.num_rows, 1 - rest)
            for first, _, rows, hashes in features(batch.column("text"), restore) if len(keys) else ():
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = keys[at] == hashes
                pairs = np.unique(rows[hit] * len(keys) + at[hit])
                np.multiply.at(clean, pairs // len(keys) + first, 1 - values[pairs % len(keys)])
            yield finish(batch, 1 - clean)

    return docs.mapInArrow(run, schema)


def score(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Adds ``score`` to (doc_id, text): the probability, from 0 to 1, that a text is toxic.

    ``labels`` has doc_id and toxic (0 or 1) of the documents to learn from. A null or empty text gets the score of a text
    without any marker; so does every text when no label is given.
    """
    finish = lambda batch, scores: pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return _scored(docs.select("doc_id", "text"), labels, finish, "doc_id long, score double", **options)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with all their columns. ``labels`` has doc_id and toxic.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    return _scored(docs, labels, lambda batch, scores: batch.filter(pa.array(scores < threshold)), docs.schema)
