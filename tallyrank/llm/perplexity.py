"""Text quality: counts of repetition and symbols, and character 4-gram perplexity bands.

Spark counts the 4-grams of every language. A modified Kneser-Ney model of each is kept
as sorted arrays of gram codes with their log probabilities. A document is rejected when
its perplexity leaves the band that its language's documents keep to: above it stands
text unlike the language, below it text that says the same over and over.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.blocks import Block, RangeHash, blocks, mix
from tallyrank.operators.layout import scratch_path, write_table

ORDER = 4
#: Bits of a character in a gram's code: four fill 64 bits. Rare characters beyond U+FFFF share the codes of the private area.
BITS = 16
_PRIVATE, _PRIVATE_SIZE = 0xE000, 6400

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def characters(data: np.ndarray) -> np.ndarray:
    """Code of every character of UTF-8 bytes. A-Z read as lower case, all ASCII white space as a space."""
    x = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    x = np.where((x >= 0x41) & (x <= 0x5A), x | 0x20, np.where((x >= 0x09) & (x <= 0x0D), 0x20, x))
    return np.where(x > 0xFFFF, _PRIVATE + x % _PRIVATE_SIZE, x).astype(np.uint64)


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 4-grams that lie inside one row, and each row's number of them."""
    x = characters(block.data)
    offsets = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    n = max(0, len(x) - ORDER + 1)
    code = np.zeros(n, dtype=np.uint64)
    for k in range(ORDER):
        code = (code << np.uint64(BITS)) | x[k : k + n]
    inside = np.ones(n, dtype=bool)
    for k in range(1, ORDER):
        cuts = offsets[1:-1] - k
        inside[cuts[(cuts >= 0) & (cuts < n)]] = False
    return code[inside], np.maximum(np.diff(offsets) - ORDER + 1, 0)


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each 4-gram occurs in each language of (lang, text): (lang, gram, n).

    Texts with more than one symbol to ten words are left out, or their menus and symbol runs would
    count as usual for the language.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                for block in blocks(batch.column(1).filter(pa.array(langs == lang))):
                    codes, counts = grams(block)
                    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[block.data])])[block.offsets]
                    plain = 10 * np.diff(symbols) <= np.diff(block.word_offsets)
                    seen, n = np.unique(codes[np.repeat(plain, counts)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _last(codes: np.ndarray, n: int) -> np.ndarray:
    """The last n characters of each gram."""
    return codes & np.uint64((1 << BITS * n) - 1)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0, *(k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3))], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


class GramModel:
    """Modified Kneser-Ney model: sorted gram codes with log probabilities, and for unseen grams the shorter ones."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.levels = []
        codes, counts = np.asarray(codes, np.uint64), np.asarray(counts, float)
        order = np.argsort(codes)
        stack = [(codes[order], counts[order])]
        for n in range(ORDER - 1, 0, -1):
            stack.append(np.unique(_last(stack[-1][0], n), return_counts=True))
        for keys, seen in reversed(stack):
            context, where = np.unique(keys >> np.uint64(BITS), return_inverse=True)
            total = np.bincount(where, seen)
            cut = _discounts(seen)[np.minimum(seen, 3).astype(int)]
            rest = np.bincount(where, cut) / total
            shorter = self._find(_last(keys, len(self.levels)), len(self.levels))
            value = np.log((seen - cut) / total[where] + rest[where] * np.exp(shorter))
            self.levels.append((keys, value.astype(np.float32), context, np.log(rest).astype(np.float32)))

    def _find(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Log probability of the last character of each n-gram after the others."""
        if n == 0:
            return np.full(len(codes), -np.log(1 << BITS), dtype=np.float32)
        keys, value, contexts, rest = self.levels[n - 1]
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        out, new = value[at], np.flatnonzero(keys[at] != codes)
        if len(new):
            shorter, context = self._find(_last(codes[new], n - 1), n - 1), codes[new] >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out[new] = shorter + np.where(contexts[at] == context, rest[at], 0)
        return out

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        return self._find(codes, ORDER)


def text_counts(block: Block) -> list[np.ndarray]:
    """For each row: words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    starts, ends = block.words
    sums = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    chars, symbols = sums((block.data & 0xC0) != 0x80), sums(_SYMBOL[block.data])

    breaks = np.flatnonzero(block.data == 0x0A)
    first = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    last = np.sort(np.concatenate([block.offsets[1:], breaks]))
    full = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last = first[full], last[full]
    rows = np.searchsorted(block.offsets, first, side="right") - 1
    lines = np.unique(mix(block.bytes_hash.of(first, last) + rows.astype(np.uint64)), return_index=True)[1]
    repeated = np.bincount(rows, minlength=block.rows) - np.bincount(rows[lines], minlength=block.rows)

    n = max(0, len(starts) - 2)
    row = block.word_rows
    at = np.flatnonzero(row[:n] == row[2:]) if n else np.zeros(0, int)
    value = mix(RangeHash(block.word_hashes).of(at, at + 3) + row[at].astype(np.uint64))
    _, which, times = np.unique(value, return_inverse=True, return_counts=True)
    found = at[times[which] > 1]
    again = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        again[found + k] = True
    return [np.diff(block.word_offsets), block.row_sums(chars[ends] - chars[starts]), symbols[block.offsets[1:]] - symbols[block.offsets[:-1]], repeated, block.row_sums(again)]


MEASURES = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"


def measure(docs: DataFrame, models: dict[str, GramModel]) -> DataFrame:
    """The counts and the log perplexity of each (doc_id, lang, text); texts under four characters have none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for block in blocks(batch.column(2)):
                codes, counts = grams(block)
                ends = np.cumsum(counts)
                own = np.array(langs[block.first_row : block.first_row + block.rows], dtype=object)
                value = np.zeros(len(codes), dtype=np.float32)
                for lang in set(own):
                    mine = np.repeat(own == lang, counts)
                    value[mine] = models[lang].log_probability(codes[mine]) if lang in models else -np.log(1 << BITS)
                sums = np.concatenate([[0], np.cumsum(value, dtype=np.float64)])
                mean = -(sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)
                numbers = [pa.array(np.asarray(c, np.int64)) for c in text_counts(block)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows), pa.array(own, pa.string()), *numbers, pa.array(mean, mask=counts == 0)],
                    [c.split()[0] for c in MEASURES.split(", ")])

    return docs.select("doc_id", "lang", "text").mapInArrow(run, MEASURES)


def judge(docs: DataFrame, below: float = 3.0, above: float = 3.0) -> DataFrame:
    """Quality counts and verdict of each (doc_id, lang, text).

    ``base_failed``: fewer than 50 words, or over half of the words in repeated windows. The
    band of a language runs from ``below`` interquartile ranges under the first quartile of log
    perplexity to ``above`` of them over the third, for its documents that did not fail; three are the
    usual fence for far outliers. ``kept``: the document did not fail and lies in the band. A null text
    is empty; a null lang is a language. A language without plain texts has no model, so all its
    documents are equally perplexing.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    counts = count_grams(docs).toPandas()
    models = {lang: GramModel(own.gram.to_numpy().view(np.uint64), own.n.to_numpy()) for lang, own in counts.groupby("lang")}
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = write_table(measure(docs, models).withColumn("base_failed", failed), scratch_path(spark, "measures"))
    low, high = (F.percentile_approx("log_perplexity", q, 10_000) for q in (0.25, 0.75))
    bands = rows.where("not base_failed").groupBy("lang").agg(low.alias("low"), high.alias("high"))
    bands = bands.select(F.col("lang").alias("of"), (F.col("low") - below * (F.col("high") - F.col("low"))).alias("low"), (F.col("high") + above * (F.col("high") - F.col("low"))).alias("high"))
    out = rows.join(F.broadcast(bands), F.col("lang") == F.col("of"), "left")
    fits = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(True))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & fits).alias("kept"), F.exp("log_perplexity").alias("perplexity"))
