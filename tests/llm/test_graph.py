"""Connected components against union-find."""

from __future__ import annotations

import random

import pytest

from tallyrank.llm.graph import components


def by_union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


_random = random.Random(5)
CASES = {
    "none": [],
    "stars already": [(9, 1), (8, 1), (7, 2)],
    "long path": [(i, i + 1) for i in range(40)],
    "random, with loops, repeats and nulls": [(_random.randrange(200), _random.randrange(200)) for _ in range(120)]
    + [(5, 5), (3, 4), (4, 3), (None, 3), (3, None)],
}


@pytest.mark.parametrize("name", CASES)
def test_smallest_reachable_id(spark, name):
    rows = components(spark.createDataFrame(CASES[name], "a long, b long")).collect()
    assert len(rows) == len({row.id for row in rows})
    assert {row.id: row.component for row in rows} == by_union_find(CASES[name])
