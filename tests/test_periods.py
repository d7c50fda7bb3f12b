"""Attributes by period of validity, against a comparison of every row with every period."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from tallyrank.operators.periods import attach_valid

ROWS, PERIODS = "id long, state string, day date", "state string, valid_from date, valid_to date, region string, chief string"


def valid_on(periods: list[tuple], state: str | None, day: date | None) -> tuple:
    """The attributes of the period that started last, if it still holds."""
    started = [p for p in periods if state and day and p[0] == state and (p[1] or date.min) <= day]
    if not started:
        return None, None
    last = max(started, key=lambda p: (p[1] or date.min, p[2] or date.max, (p[3] is not None, p[3] or ""), (p[4] is not None, p[4] or "")))
    return last[3:] if day < (last[2] or date.max) else (None, None)


@pytest.mark.parametrize(("bin_days", "max_broadcast_rows"), [(7, 1_000_000), (366, 0)])
def test_each_row_gets_the_values_of_its_day(spark, bin_days, max_broadcast_rows):
    rng = random.Random(bin_days)
    some_day = lambda: rng.choice([None, *[date(2019, 12, 1) + timedelta(days=rng.randrange(900)) for _ in range(9)]])
    state = lambda: rng.choice(["SP", "SP", "SP", "RJ", "AC", None])
    periods = [(state(), some_day(), some_day(), rng.choice(["Sul", "Norte", None]), rng.choice(["a", "b", None])) for _ in range(40)]
    periods += periods[:3]
    rows = [(i, state(), some_day()) for i in range(500)] + [(0, "SP", date(1900, 1, 1))] * 2
    df, dim = spark.createDataFrame(rows, ROWS), spark.createDataFrame(periods, PERIODS)
    joined = attach_valid(df, dim, "state", "day", bin_days=bin_days, max_broadcast_rows=max_broadcast_rows)
    got = sorted(map(str, map(tuple, joined.collect())))
    assert got == sorted(str((*row, *valid_on(periods, *row[1:]))) for row in rows)
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()


def test_empty_tables_and_clashing_names(spark):
    df, dim = spark.createDataFrame([(1, "SP", None)], ROWS), spark.createDataFrame([("SP", None, None, "Sul", "a")], PERIODS)
    assert attach_valid(df, dim, "state", "day").collect() == [(1, "SP", None, None, None)]
    assert attach_valid(df.limit(0), dim, "state", "day").count() == 0
    assert attach_valid(df, dim.limit(0), "state", "day").count() == 1
    with pytest.raises(ValueError, match="region"):
        attach_valid(df.withColumnRenamed("id", "region"), dim, "state", "day")
