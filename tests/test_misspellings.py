"""Misspelt labels against comparing all pairs, and columns chosen by keywords. All labels are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyrank.plans.misspellings import misspelt_labels
from tallyrank.sources.exports import select_by_keywords


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_pairs_within_two_edits_are_found(spark):
    rng = random.Random(6)
    labels = ["", "A", "a", "É1", "LIRA-RNA", "x" * 300, "x" * 298 + "y"] + ["".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(60)]
    for base in ["LIRA-RNA", "ÇEDILHA \U0001f600 NOVA", "BETA"] * 15:
        text = list(base)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "Z", "é"])
        labels.append("".join(text))
    counts = Counter(labels + labels[:40] * 2)
    want = set()
    for a, b in combinations(counts, 2):
        if edits(a, b) <= 2:
            likely, label = sorted((a, b), key=lambda t: (-counts[t], t))
            want.add((label, likely, edits(a, b), counts[label], counts[likely]))
    rows = spark.createDataFrame([(t,) for t in [*counts.elements(), None]], "vaccine string").repartition(3)
    got = [tuple(r) for r in misspelt_labels(rows).collect()]
    assert set(got) == want and len(got) == len(want)


def test_columns_are_chosen_by_keywords(spark):
    df = spark.createDataFrame([("1", "sp", "x", "RJ")], "`doc.id` string, `Residence UF` string, vacina_nome string, facility_uf string")
    roles = {"state": ("uf",), "site": ("UF", "facility"), "document": ("documento",)}
    assert select_by_keywords(df, roles, ["document"]).collect()[0].asDict() == {"state": "sp", "site": "RJ", "document": "1"}
    with pytest.raises(ValueError, match="document"):
        select_by_keywords(df, roles)
