"""Loads merged into the kept table of current records. All records are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from tallyrank.operators.dedup import latest_per_key
from tallyrank.plans.loads import RecordStore, merge_monthly_loads

SCHEMA = "record_id string, `lot no.` string, ingested_at timestamp, dose string"


def records(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    days = [datetime(2021, m, d, 5) for m in (1, 2, 4) for d in (1, 28)]
    rows = [(str(rng.randrange(40)), rng.choice(["a", "b", None]), rng.choice(days), rng.choice(["1", None])) for _ in range(150)]
    return rows + rows[:20]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(records(), SCHEMA).repartition(3)


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_every_load_leaves_the_latest_records(spark, table, scratch):
    held: dict = {}
    for month in (1, 2, 4):
        store = RecordStore(spark, scratch, buckets=3)  # as after a restart
        until = table.where(f"ingested_at < '2021-0{month + 1}-01'")
        merge_monthly_loads(store, until)
        want = latest_per_key(until, "record_id", "ingested_at")
        assert rows_of(store.current()) == rows_of(want)
        now = {r[0]: (r[1], r[3]) for r in want.collect()}
        load = [r for r in records() if r[2].month == month]
        ids = {r[0] for r in load}
        replaced = sum(i in held and held[i] != now[i] for i in ids)
        entry = store.log().where(f"load_month = '2021-0{month}-01'").select("load_month", "load_rows", "new_records", "replaced_records", "unchanged_records", "total_records")
        assert rows_of(entry) == [(date(2021, month, 1), len(load), len(ids - set(held)), replaced, len(ids & set(held)) - replaced, len(now))]
        held = now
    log, before = rows_of(store.log()), rows_of(store.current())
    merge_monthly_loads(RecordStore(spark, scratch, buckets=3), table)
    assert rows_of(store.log()) == log and rows_of(store.current()) == before


def test_waiting_loads_are_merged_in_one_pass(spark, table, scratch):
    store = RecordStore(spark, scratch, buckets=3)
    merge_monthly_loads(store, table.where("month(ingested_at) = 1"))
    merge_monthly_loads(store, table)
    assert store.log().select("version").distinct().count() == 2
    for month in (2, 4):
        want = latest_per_key(table.where(f"month(ingested_at) <= {month}"), "record_id", "ingested_at")
        assert rows_of(store.current(after=date(2021, month, 1))) == rows_of(want)
    apart = RecordStore(spark, f"{scratch}-apart", buckets=3)
    for month in (1, 2, 4):
        apart.merge(date(2021, month, 1), table.where(f"month(ingested_at) = {month}"))
    columns = [c for c in store.log().columns if c != "version"]
    assert rows_of(store.log().select(columns)) == rows_of(apart.log().select(columns))
    assert rows_of(store.current()) == rows_of(apart.current())


def test_stop_before_the_log_entry_changes_nothing(spark, table, scratch, monkeypatch):
    store = RecordStore(spark, scratch, buckets=2)
    store.merge(date(2021, 1, 1), table.where("month(ingested_at) = 1"))
    before = rows_of(store.current())
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.merge(date(2021, 2, 1), table.where("month(ingested_at) = 2"))
    again = RecordStore(spark, scratch, buckets=2)
    assert rows_of(again.current()) == before
    merge_monthly_loads(again, table)
    assert rows_of(again.current()) == rows_of(latest_per_key(table, "record_id", "ingested_at"))
    other = RecordStore(spark, scratch, buckets=5)
    assert other.current().count() == again.current().count() and other.buckets == 2


def test_kept_records_are_not_shuffled(spark, table, scratch):
    store = RecordStore(spark, scratch, buckets=4)
    store.merge(date(2021, 1, 1), table.where("month(ingested_at) = 1"))
    version, _ = store._state()
    plan = store.merged(store.table(version, table, "kept_for_plan"), table)._jdf.queryExecution().executedPlan().toString()
    kept = plan[plan.index("SortMergeJoin") :]
    kept = kept[: kept.index("_key#", kept.index("kept_for_plan"))]
    assert "Exchange" not in kept and plan.count("Exchange") == 1
    spark.sql("DROP TABLE kept_for_plan")
