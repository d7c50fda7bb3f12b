"""Identifiers found from their context, and entities against a plain search. All data here is made up."""

from __future__ import annotations

import random
import re

from tallyrank.llm.personal_data import KINDS, find_personal_data, luhn

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_entity(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def spans_by_id(spark, texts: list[str | None]) -> dict[int, str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.spans for r in find_personal_data(docs).collect()}


def test_entities_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["a.b", "@", "x-y", ".", "org", " ", "4111111111111111", "5500 0000-0000 0004", "1.2.3.4", "256", "+", "1 (017) 555", "-", "7713", "é", "\n", "000", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    got = spans_by_id(spark, texts)
    for i, text in enumerate(texts):
        want = [f"{kind}:{m.start()}:{m.end()}" for kind in KINDS for m in re.finditer(PATTERNS[kind], text) if is_entity(kind, m[0])]
        assert [s for s in got[i].split(",") if s and not s.startswith("id:")] == want


def test_known_values_teach_the_words_around_unknown_ones(spark):
    known = [f"Guest {n} gave passport: {n}{n}@mail.example at noon" for n in "abcdef"]
    others = ["my passport number X1234567 is lost", "the shelf number X1234567 is full", "My passport. The shelf holds K7654321", "born 2001-02-03, passport 2001-02-03", None, ""]
    got = spans_by_id(spark, known + others)
    assert [got[i] for i in range(6, 12)] == ["id:19:27", "", "", "", "", ""]


def test_words_that_mostly_stand_before_plain_numbers_teach_nothing(spark):
    known = [f"write to {n}{n}@mail.example" for n in "abcdef"]
    numbers = [f"from {n} to {n}th" for n in range(10, 30)]
    assert spans_by_id(spark, [*known, *numbers, "turn to KX123456"])[26] == ""


def test_a_found_value_teaches_further_contexts(spark):
    codes = [f"KX12345{n}" for n in range(8)]
    known = [f"passport {n}{n}@mail.example" for n in "abcdefghijklmnopqrst"]
    found = [f"passport {c}" for c in codes]
    second = [f"visa {c}" for c in codes]
    assert spans_by_id(spark, [*known, *found, *second, "visa QQ998877"])[36] == "id:5:13"
