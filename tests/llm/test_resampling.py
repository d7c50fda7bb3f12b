"""Importance resampling against a plain version on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tallyrank.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight int, score string"


def plain_runs(text, longest=2) -> tuple[int, list[bytes]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_runs_of_any_length_are_found():
    for longest in (1, 2, 3):
        pattern = resampling.run_pattern(longest)
        for text in ("", "one", "One,two", "a b c a b c", " ÄÖ-ü\x00x_y ", "\u00a0 a"):
            n, codes = resampling.run_buckets(text.encode(), pattern, longest, 10_000)
            words, runs = plain_runs(text, longest)
            assert n == words and sorted(codes) == sorted(crc32(r) % 10_000 for r in runs)


def test_draw_matches_the_plain_version(spark):
    rng = random.Random(4)
    words = ["red", "Blue", "grün", "a1", "the", "of", "x", "y"]
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=rng.choice([0, 3, 19, 20, 40, 200]))) for _ in range(120)] + [None, "", "the of " * 20_000]
    rows = [(i, t, 5, "x") for i, t in enumerate(texts)]
    target = ["the of the of x", "RED red", None]
    raw = Counter(crc32(f) % 10_000 for t in texts for f in plain_runs(t)[1])
    wanted = Counter(crc32(f) % 10_000 for t in target for f in plain_runs(t)[1])
    s_all, t_all, want = raw.total(), wanted.total(), {}
    for i, t in enumerate(texts):
        n, runs = plain_runs(t)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((raw[b] + 1) * (t_all + 10_000)))) for b in (crc32(f) % 10_000 for f in runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n]
    able = sorted((i for i in want if want[i][4] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[: 25 * len(able) // 100], 1):
        want[i][3] = rank
    got = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == {i: w[:4] for i, w in want.items()}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    text = "a b " * 20
    rows = spark.createDataFrame([(None, text, 1, ""), *[(3, text, 1, "")] * 8], SCHEMA)
    assert resampling.resample(empty, empty).count() == 0
    got = resampling.resample(rows, empty).collect()
    assert len(got) == 9 and sorted(r.rank for r in got if r.rank) == [1, 2]
    assert [(r.score, r.rank) for r in got if r.doc_id is None] == [(None, None)]
