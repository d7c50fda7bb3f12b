"""Personal data in texts: fixed patterns, and identifiers found by the words around them.

E-mail and IP addresses, card and phone numbers have patterns of their own. Other
identifiers are found by bootstrapping: known entities show which lexical contexts
introduce identifiers, these contexts show further identifiers, and so on. A context is
a key (``token =``) or the words around a value (``passport`` up to three words before
it). Spark scores the graph of contexts and values.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.layout import scratch_path, write_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word, a colon or equals sign, and the value behind it.
_KEYED = re.compile(r"(?<![\w.-])[\d_.-]*+(?<!\w)([^\W\d_][\w.-]++)[\"']?[ \t]{0,2}([:=])[ \t]{0,2}[\"']?([^\s\"'|,;<>]{6,})")
#: Values that are identifiers wherever they stand: 24 or more hexadecimal digits with both letters and digits.
_HEX = re.compile(r"(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{24,}", re.I)
#: A run of letters, digits and joining signs that holds a digit.
_WITH_DIGIT = re.compile(r"(?<![\w./+-])(?:[^\W\d]|[./+-])*+\d[\w./+-]*+")
_DATE = re.compile(r"\d{4}-\d\d?-\d\d?|\d\d?-\d\d?-\d{4}")
_WORD = re.compile(r"[^\W\d_]+")
_WORD_BEHIND = re.compile(r"[^\w\n]{1,3}([^\W\d_]+)")
_SENTENCE_END = re.compile(r"[!?]\s|\.\s+(?=\w)|\n")
#: How many characters before a value its context words may lie.
REACH = 120


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a dotted domain, in time proportional to the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def entities(text: str) -> list[list[tuple[int, int]]]:
    """Spans of each of KINDS, in code points, end exclusive."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    small = lambda part: int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3
    return [
        list(_emails(text)),
        [m.span() for m in _IP.finditer(text) if all(map(small, m[0].split(".")))],
        [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := digits(m)) <= 19 and luhn(d)],
        [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15] if "+" in text else [],
    ]


def _is_identifier_like(value: str) -> bool:
    """Codes of six or more characters with a digit, and numbers of seven or more digits.

    Dates, paths, decimals and numbers as long as a card number that fail its check sum are none.
    """
    if any(c.isalpha() for c in value):
        return len(value) >= 6 and "/" not in value
    digits = sum(c.isdigit() for c in value)
    return digits >= 7 and not 13 <= digits <= 19 and not re.search("[./+]", value) and not _DATE.fullmatch(value)


def _word_contexts(text: str, start: int, end: int) -> set[str]:
    """The words around a value as patterns, with ``_`` in the value's place.

    These are each of the three words before it in the sentence, the two words next before it, and the word
    before with the word behind. Words count when they begin in the REACH characters before the value.
    """
    words = _WORD.findall(_SENTENCE_END.split(text[max(0, start - REACH) : start].lower())[-1])
    words = words[1:] if start > REACH and len(words) > 3 else words
    behind = _WORD_BEHIND.match(text, end)
    out = {f"{w} .. _" for w in words[-3:]}
    if len(words) > 1:
        out.add(f"{words[-2]} {words[-1]} _")
    if words and behind:
        out.add(f"{words[-1]} _ {behind[1].lower()}")
    return out


def _candidates(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int | None, int | None, str, str, bool]]:
    """Values and their contexts: (start, end, context, value, known to be an identifier).

    ``known`` holds the sorted spans of entities. Values that can't be identifiers, as ``10`` or ``3rd``, come
    without a place: they only count against their contexts.
    """
    ends, starts = dict(known), [a for a, _ in known]
    reach = list(accumulate((b for _, b in known), max))

    def is_free(a: int, b: int) -> bool:
        before = bisect_left(starts, b)
        return not before or reach[before - 1] <= a

    values = [(a, b, text[a:b], True) for a, b in known]
    keyed = []
    for m in _KEYED.finditer(text) if "=" in text or ":" in text else ():
        a, value = m.start(3), m[3].rstrip(".!?)")
        is_known = a in ends or bool(_HEX.fullmatch(value))
        if is_known or (any(c.isdigit() for c in value) and is_free(a, m.end(3))):
            end = ends.get(a, a + len(value))
            yield a, end, f"{m[1].lower()}{m[2]}", value, is_known
            keyed.append((a, end))
            if a not in ends:
                values.append((a, end, value, is_known))
    keyed.append((len(text) + 1, len(text) + 1))
    at = 0
    for m in _WITH_DIGIT.finditer(text):
        value = m[0].rstrip(".-+/")
        a, b = m.start(), m.start() + len(value)
        while keyed[at][1] <= a:
            at += 1
        if keyed[at][0] >= b and is_free(a, b):
            values.append((a, b, value, bool(_HEX.fullmatch(value))))
    for a, b, value, is_known in values:
        place = (a, b) if is_known or _is_identifier_like(value) else (None, None)
        for context in _word_contexts(text, a, b):
            yield *place, context, value, is_known


FOUND = "row long, doc_id long, n array<long>, base string, start int, end int, context string, value string, known boolean"


def scan(docs: DataFrame) -> DataFrame:
    """Entities and candidates for identifiers of each (doc_id, text).

    Each text gives one row with its entities (``base`` is set) and one row for each candidate and context
    (``context`` is set). ``row`` ties them together, as doc_id may repeat.
    """
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n", pa.list_(pa.int64())), ("base", pa.string()),
                        ("start", pa.int32()), ("end", pa.int32()), ("context", pa.string()), ("value", pa.string()), ("known", pa.bool_())])

    def results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = entities(text or "")
                base = ",".join(f"{kind}:{a}:{b}" for kind, spans in zip(KINDS, found) for a, b in spans)
                yield row, doc_id, [len(f) for f in found], base, None, None, None, None, None
                for candidate in _candidates(text or "", sorted({s for f in found for s in f})):
                    yield row, None, None, None, *candidate
                row += 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(results(batches), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, FOUND)


def confident_contexts(candidates: DataFrame, rounds: int = 3, least: float = 0.6, support: int = 3) -> DataFrame:
    """Contexts that introduce identifiers: (context, confidence).

    ``candidates`` has (context, value, known). A context's confidence is the mean belief in its distinct
    values, held down when there are few; a value is believed as far as its best context
    is, and fully when it is known. Repeated rows count once.
    """
    spark = candidates.sparkSession
    edges = write_table(candidates.groupBy("context", "value").agg(F.max("known").alias("known")), scratch_path(spark, "contexts"))
    belief = edges.withColumn("belief", F.col("known").cast("double"))
    for _ in range(rounds):
        scores = belief.groupBy("context").agg((F.sum("belief") / (F.count("*") + 1)).alias("confidence"), F.sum("belief").alias("support"))
        scores = scores.where((F.col("confidence") >= least) & (F.col("support") >= support)).select("context", "confidence")
        scores = write_table(scores, scratch_path(spark, "contexts"))
        values = edges.where(~F.col("known")).join(scores, "context").groupBy("value").agg(F.max("confidence").alias("best"))
        belief = edges.join(values, "value", "left").withColumn("belief", F.when(F.col("known"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))))
    return scores


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each (doc_id, text).

    Returns doc_id, the number of entities of each kind, ``base_sha256`` over their spans, and
    ``spans``: these and the identifiers that contexts gave away, as ``id:start:end``. Spans count code
    points. A null text is empty; each row, repeated or not, is judged by itself.
    """
    rows = write_table(scan(docs), scratch_path(docs.sparkSession, "entities"))
    candidates = rows.where(F.col("context").isNotNull())
    contexts = confident_contexts(candidates)
    new = candidates.where(F.col("start").isNotNull()).join(contexts, "context").groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("new"))
    out = rows.where(F.col("base").isNotNull()).select("row", "doc_id", "n", "base").join(new, "row", "left")
    spans = F.transform("new", lambda s: F.concat_ws(":", F.lit("id"), s["start"].cast("string"), s["end"].cast("string")))
    taken = F.transform(F.split("base", ","), lambda s: F.regexp_replace(s, "^[a-z]+", "id"))
    spans = F.array_except(spans, taken)
    full = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.when(F.size(spans) > 0, F.concat_ws(",", spans)))
    return out.select("doc_id", *[F.col("n")[i].alias(f"n_{k}") for i, k in enumerate(KINDS)], F.sha2("base", 256).alias("base_sha256"), full.alias("spans"))
