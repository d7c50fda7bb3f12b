"""The change feed of the ranking and distinct patients by period, on small made-up tables."""

from __future__ import annotations

import random
from datetime import date, datetime

from tallyrank.plans.rankings import top_vaccines_ranked
from tallyrank.plans.series import daily_patient_sketches, patients_by_period
from tallyrank.streaming.changes import change_feed, monthly_counts


def test_changes_rebuild_every_ranking(spark):
    rng = random.Random(2)
    months = [datetime(2021, m, 7) for m in (1, 2, 3, 5, 6, 9)]
    rows = [(rng.choice(["SP", "sp", "RJ", None]), rng.choice("ABCDEFGH-") * rng.choice([1, 1, 2]), month) for month in months for _ in range(rng.choice([3, 30, 60]))]
    rows = [r for r in rows if not (r[0] == "RJ" and r[2].month == 3)]
    doses = spark.createDataFrame(rows, "residence_uf string, vacina_nome string, ingested_at timestamp").repartition(3)
    feed = [tuple(r) for r in change_feed(monthly_counts(doses)).collect()]
    copy: dict = {}
    for month in months:
        before = dict(copy)
        changes = [r for r in feed if r[0] == month.date().replace(day=1)]
        for _, state, vaccine, change, count, rank in changes:
            assert {"added": (state, vaccine) not in before, "changed": before.get((state, vaccine)) not in (None, (count, rank)), "removed": (state, vaccine) in before}[change]
            copy.pop((state, vaccine), None)
            if change != "removed":
                copy[state, vaccine] = (count, rank)
        want = top_vaccines_ranked(doses.where(doses.ingested_at <= month)).collect()
        assert copy == {(r.state, r.vaccine): (r["count"], r["rank"]) for r in want}
        assert len({r[:3] for r in changes}) == len(changes)
    assert {r[3] for r in feed} == {"added", "changed", "removed"}


def test_patients_by_period_come_from_small_summaries(spark):
    doses = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'sp', 'RJ') as residence_uf", "cast(id % 20000 as string) as patient_key",
        "cast(date_add(date'2021-01-31', cast(id % 700 as int)) as string) as applied_date")
    doses = doses.unionByName(doses.limit(500))
    sketches = daily_patient_sketches(doses)
    assert max(len(r.patients) for r in sketches.collect()) < (1 << 14) + 100
    patients: dict = {}
    for r in doses.collect():
        day = date.fromisoformat(r.applied_date)
        patients.setdefault((r.residence_uf.upper(), day.year * 12 + day.month), set()).add(r.patient_key)
    got = {(r.state, r.month.year * 12 + r.month.month): tuple(r)[2:] for r in patients_by_period(sketches).collect()}
    assert got.keys() == patients.keys()
    for (state, month), found in got.items():
        for number, first in zip(found, (month, month - 11, 0)):
            true = len(set().union(*(p for (s, m), p in patients.items() if s == state and first <= m <= month)))
            assert abs(number - true) <= max(1, 0.05 * true)
