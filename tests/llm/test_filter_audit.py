"""The filter audit against running every order on small tables with odd rows."""

from __future__ import annotations

import re
from itertools import permutations

from tallyrank.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The texts are made up for the test.
DIFFERENT = " ".join(f"w{i}é" for i in range(200))
TEXTS = [DIFFERENT, DIFFERENT, DIFFERENT + " $", DIFFERENT.upper(), "a " * 300, "a " * 300, None, "", "", "Ab", "x | y", "\x1c\u00a0", DIFFERENT, "a b\n" * 5000, "AB#"]
ROWS = [(i * 7, t, ["s1", None, "s2", ""][i % 4], 1, "x") for i, t in enumerate(TEXTS)]
ROWS += [(None, DIFFERENT, "s1", 1, "x"), ROWS[4]]
LABELS = [(0, 1.0, None), (7, 1.0, 1.0), (28, 0.0, 1.0), (35, None, 1.0), (70, 1.0, 0.0), (84, 1.0, 1.0), (None, 1.0, 1.0), (9999, 1.0, 1.0)]
SCHEMA = "doc_id long, text string, source string, fails int, first string"


def failures(doc_id, text) -> set[str]:
    words = WORD.findall(text)
    first = min((i for i, t, *_ in ROWS if i is not None and (t or "") == text), default=None)
    rules = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc_id is not None and first < doc_id,
    }
    return {letter for letter, fails in rules.items() if fails}


def test_audit_equals_running_every_order(spark):
    good = {i for i, q, _ in LABELS if q == 1 and i is not None}
    toxic = {i for i, _, t in LABELS if t == 1 and i is not None}
    docs = [(i, s or "", failures(i, t or "")) for i, t, s, *_ in ROWS]
    want, shapley = {}, {}
    for part in {s for _, s, _ in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[1] == part]
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[2]]
                left = [d for d in left if letter not in d[2]]
                failing = [d for d in docs if d[1] == part and letter in d[2]]
                want[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(d[2] == {letter} for d in failing),
                                           sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone))
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
    got = filter_audit.audit(spark.createDataFrame(ROWS, SCHEMA).repartition(3), spark.createDataFrame(LABELS, "doc_id long, quality double, toxic double")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert len(got) == len(want)


def test_audit_of_nothing_has_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_full_filter_still_finds_every_repeat(spark):
    """With far too few counters nearly every text may repeat, and no repeat is missed."""
    rows = spark.range(60_000).selectExpr("id", "xxhash64(id div 2 * if(id < 100, 1, 2) + if(id < 100, 0, id % 2)) as hash")
    for most in (1 << 15, 1 << 30):
        marked = filter_audit.RepeatFilter(rows, most).mark(rows)
        assert marked.where("id < 100 and not may_repeat").count() == 0
        unique = marked.where("id >= 100 and may_repeat").count()
        assert unique < 3_000 if most > 1 << 15 else unique > 30_000
