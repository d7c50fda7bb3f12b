"""Timing comparisons on a made-up log with copies, nulls, ties and single-engine runs."""

from __future__ import annotations

from math import comb

import pytest

from tallyrank.plans import timings
from tallyrank.plans.timings import engine_speed_verdicts, median_bounds

ROWS = [
    (1, "spark", 2.0, 1.0, 0.5),
    (1, "spark", 2.0, 1.0, 0.5),
    (1, "pandas", 2.0, None, 0.25),
    (1, "python", 3.0, 4.0, 0.25),
    (2, "spark", 1.0, 1.0, 1.0),
    (3, "pandas", None, 1.0, 1.0),
    (3, "python", 1.0, 1.0, 1.0),
    (3, "duckdb", 0.0, 0.0, 0.0),
]


def log(spark):
    return spark.createDataFrame(ROWS, "run_id bigint, engine string, read_s double, transform_s double, aggregate_s double")


def test_comparison_winners(spark):
    got = {(r.run_id, r.stage): (r.spark, r.pandas, r.python, r.winner) for r in timings.stage_timing_comparison(log(spark)).collect()}
    assert len(got) == 12
    assert got[(1, "Read")] == (2.0, 2.0, 3.0, "spark")
    assert got[(1, "Transform")] == (1.0, 0.0, 4.0, "pandas")
    assert got[(1, "Aggregate")] == (0.5, 0.25, 0.25, "pandas")
    assert got[(1, "Total")] == (3.5, 2.25, 7.25, "pandas")
    assert got[(2, "Total")] == (3.0, None, None, "spark")
    assert got[(3, "Read")] == (None, 0.0, 1.0, "pandas")


def test_long_form_uses_copies_once(spark):
    long = timings.stage_seconds_long(log(spark))
    assert long.count() == 4 * 7
    assert long.where("run_id = 1 AND engine = 'spark' AND stage = 'Total'").first().seconds == 3.5


def test_winner_counts_skip_single_engine_runs(spark):
    wins = {(r.stage, r.winner): r.wins for r in timings.run_winner_counts(timings.stage_timing_comparison(log(spark))).collect()}
    assert sum(v for (s, _), v in wins.items() if s == "Total") == 2
    assert wins[("Read", "spark")] == 1 and wins[("Read", "pandas")] == 1


def test_median_bounds():
    assert [median_bounds(n) for n in (1, 5, 6, 8, 9, 11, 12)] == [0, 0, 1, 1, 2, 2, 3]
    for n in (50, 333, 1000):
        k, half = median_bounds(n), 2**n // 40
        assert sum(comb(n, i) for i in range(k)) <= half < sum(comb(n, i) for i in range(k + 1))
    assert median_bounds(1_000_000) == pytest.approx(500_000 - 0.98 * 1_000, abs=2)


def test_engine_speed_verdicts(spark):
    # Made-up timings: on one host pandas takes twice as long as spark, on the other there are too few runs.
    rows = [(i, e, "a", s * (1 + i / 100), None, 0.0) for i in range(9) for e, s in (("spark", 1.0), ("pandas", 2.0 + i / 10))]
    rows += [(50, "spark", "b", 1.0, 1.0, 1.0), (50, "python", "b", 1.5, 0.0, 0.0), (51, "spark", "b", 0.0, None, None), (51, "python", "b", 1.0, 0.0, 0.0), rows[0]]
    df = spark.createDataFrame(rows, "run_id long, engine string, host string, read_s double, transform_s double, aggregate_s double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in engine_speed_verdicts(df).collect()}
    assert got[("b", "spark", "python")] == (1, 0.5, None, None, None) and len(got) == 2
    runs, speedup, low, high, faster = got[("a", "spark", "pandas")]
    assert (runs, faster) == (9, "spark") and [speedup, low, high] == pytest.approx([2.4, 2.1, 2.7])
