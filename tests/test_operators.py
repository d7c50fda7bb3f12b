"""Operators on small tables built here, including ties, unmapped keys and copies."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyrank.operators import (
    approx_top_items,
    attach_region,
    latest_per_key,
    leader_per_group,
    lookup_with_default,
    pivot_variants,
    position_in_group,
    rank_in_group,
    rows_at_group_max,
    share_of_total,
    sum_by,
    top_k,
    top_n_exact,
    top_n_with_ties,
    unpivot_stages,
    winner_per_group,
)
from tallyrank.plans import reports

COUNTS = [
    ("SP", "A", 5), ("SP", "B", 5), ("SP", "C", 3), ("SP", "D", 3), ("SP", "E", 1),
    ("RJ", "A", 4), ("RJ", "B", 2),
    ("BA", "B", 6), ("BA", "A", 2), ("BA", "C", 2), ("BA", "D", 2),
    ("RS", "C", 1),
    ("XX", "A", 9),
]


@pytest.fixture(scope="module")
def counts(spark):
    return spark.createDataFrame(COUNTS, "state string, vaccine string, count bigint")


def test_ties_kept_and_exact_cut(counts):
    ties = {(r.state, r.vaccine): r["rank"] for r in top_n_with_ties(counts, "state", "count", 3).collect()}
    assert len(ties) == 12
    assert ties[("SP", "C")] == 3 and ties[("SP", "D")] == 3 and ("SP", "E") not in ties
    assert ties[("BA", "A")] == ties[("BA", "C")] == ties[("BA", "D")] == 2
    exact = {(r.state, r.vaccine) for r in top_n_exact(counts, "state", "count", 3).collect()}
    assert len(exact) == 10
    assert {v for s, v in exact if s == "SP"} == {"A", "B", "C"}
    assert {v for s, v in exact if s == "BA"} == {"B", "A", "C"}
    assert exact <= set(ties)


def test_rank_and_position(counts):
    ranks = sorted(r["rank"] for r in rank_in_group(counts, "state").where("state = 'SP'").collect())
    assert ranks == [1, 1, 3, 3, 5]
    pos = {r.vaccine: r.position for r in position_in_group(counts, "state").where("state = 'BA'").collect()}
    assert pos == {"B": 1, "A": 2, "C": 3, "D": 4}


def test_leaders(counts):
    tied = sorted((r.state, r.vaccine) for r in rows_at_group_max(counts, "state").collect())
    assert tied == [("BA", "B"), ("RJ", "A"), ("RS", "C"), ("SP", "A"), ("SP", "B"), ("XX", "A")]
    one = {r.state: r.vaccine for r in leader_per_group(counts, "state").collect()}
    assert one == {"SP": "A", "RJ": "A", "BA": "B", "RS": "C", "XX": "A"}


def test_state_leaders_order_region_and_label(counts):
    rows = reports.state_leaders_top(counts, 20).collect()
    assert [r.state for r in rows] == ["XX", "BA", "SP", "RJ", "RS"]
    assert rows[0].region is None and rows[1].region == "Nordeste"
    assert rows[2].label == "SP — A"
    assert [r.state for r in reports.state_leaders_top(counts, 2).collect()] == ["XX", "BA"]


def test_leader_share_by_region_leaves_unmapped_out(counts):
    rows = reports.leader_share_by_region(counts).collect()
    assert [(r.region, r["count"]) for r in rows] == [("Sudeste", 9), ("Nordeste", 6), ("Sul", 1)]
    assert [r.share_pct for r in rows] == [56.25, 37.5, 6.25]
    labels = [r.share_label for r in reports.leader_share_labels(reports.leader_share_by_region(counts)).collect()]
    assert labels == ["56.3%", "37.5%", "6.3%"]


def test_region_lookup_join_and_colors(spark, counts):
    joined = attach_region(counts)
    assert joined.count() == counts.count()
    assert joined.where("state = 'XX'").first().region is None
    colors = spark.createDataFrame([("Sul",), (None,), ("Mars",)], "region string")
    got = [r[0] for r in colors.select(lookup_with_default(F.col("region"), {"Sul": "#8B5CF6"}, "#94A3B8")).collect()]
    assert got == ["#8B5CF6", "#94A3B8", "#94A3B8"]


def test_attach_region_with_own_dimension(spark, counts):
    dim = spark.createDataFrame([("SP", "south-east")], "code string, region string")
    out = attach_region(counts, "state", dim, "code", max_broadcast_rows=0)
    assert out.count() == counts.count()
    assert out.where("state = 'SP'").select("region").distinct().first()[0] == "south-east"


def test_share_of_total_and_sum_by(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), (None, 4)], "k string, v bigint")
    summed = sum_by(df, "k", "v")
    assert sorted(r.k for r in summed.collect()) == ["a", "b"]
    shares = {r.k: r.share_pct for r in share_of_total(summed, "v").collect()}
    assert shares == {"a": 25.0, "b": 75.0}


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "v string, n bigint")
    assert [r.v for r in top_k(df, [F.col("n").desc(), F.col("v")], 3).collect()] == ["c", "a", "b"]


def test_latest_per_key_prefers_latest_then_smallest(spark):
    ts = datetime.datetime(2022, 1, 1)
    later = datetime.datetime(2022, 3, 1)
    rows = [
        ("r1", "x", ts),
        ("r1", "y", later),
        ("r2", "b", ts),
        ("r2", None, ts),
        ("r2", "a", ts),
        ("r3", "z", ts),
        ("r3", "z", ts),
    ]
    df = spark.createDataFrame(rows, "record_id string, lote string, ingested_at timestamp")
    got = {r.record_id: r.lote for r in latest_per_key(df, "record_id", "ingested_at").collect()}
    assert got == {"r1": "y", "r2": None, "r3": "z"}


def test_unpivot_pivot_and_winner(spark):
    df = spark.createDataFrame([(1, "spark", 2.0, 1.0), (1, "pandas", 1.0, 1.0)], "run bigint, e string, a double, b double")
    long = unpivot_stages(df, ["run", "e"], ["a", "b"], ["A", "B"])
    assert long.count() == 4
    wide = {r.stage: (r.spark, r.pandas, r.python) for r in pivot_variants(long, ["run", "stage"], "e", "seconds", ["spark", "pandas", "python"]).collect()}
    assert wide == {"A": (2.0, 1.0, None), "B": (1.0, 1.0, None)}
    order = long.withColumn("o", F.when(F.col("e") == "spark", 0).otherwise(1))
    winners = {r.stage: r.winner for r in winner_per_group(order, ["run", "stage"], "e", "seconds", "o").collect()}
    assert winners == {"A": "pandas", "B": "spark"}


def test_approx_top_items_exact_when_small(spark, counts):
    rows = counts.select("state", "vaccine", F.explode(F.array_repeat(F.lit(1), F.col("count").cast("int"))))
    approx = {(r.state, r.vaccine): r["count"] for r in approx_top_items(rows, "state", "vaccine", 1).collect()}
    assert approx[("BA", "B")] == 6 and approx[("XX", "A")] == 9 and approx[("RJ", "A")] == 4


def test_top_items_presets(spark):
    from tallyrank.plans.rankings import top_items

    rows = [("SP", "COVID-19 ALFA - X"), ("SP", "COVID-19 ALFA"), ("SP", "BETA"), ("sp", "BETA")]
    df = spark.createDataFrame(rows, "residence_uf string, vacina_nome string")
    ranked = [tuple(r) for r in top_items(df, n=1).collect()]
    assert ranked == [("SP", "BETA", 2, 1)]
    exact = [tuple(r) for r in top_items(df, n=1, profile="delimiter", ties=False).collect()]
    assert exact == [("SP", "ALFA", 2)]


def test_format_measure(spark):
    from tallyrank.functions import format_measure

    df = spark.createDataFrame([(2.25,), (12.0,)], "s double")
    assert [r[0] for r in df.select(format_measure(F.col("s"), "%.1fs")).collect()] == ["2.3s", "12.0s"]


def test_collect_result_refuses_large_tables(spark):
    from tallyrank.operators.layout import collect_result

    assert len(collect_result(spark.range(5), max_rows=5)) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        collect_result(spark.range(5), max_rows=4)


def test_latest_values_equal_those_of_the_latest_rows(spark):
    from tallyrank.operators.dedup import latest_per_key, latest_values

    rows = [("a", 1, "x", "p"), ("a", 2, "y", "q"), ("a", 2, "z", "o"), ("b", 1, None, "p"), ("b", None, "w", "p"), (None, 3, "v", "p"), (None, 3, "u", None), ("c", 1, "x", "p"), ("c", 1, "x", "p")]
    df = spark.createDataFrame(rows, "k string, t int, v string, first string").select("k", "t", "first", "v")
    want = latest_per_key(df, "k", "t").select("k", "v")
    got = latest_values(df, "k", "t", ["v"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert ("a", "z") in map(tuple, got.collect()) and (None, "u") in map(tuple, got.collect())


def test_only_rows_with_repeated_keys_are_compared(spark):
    from tallyrank.operators.dedup import split_repeated

    df = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 1), (None, 1), ("c", 1)], "k string, v int")
    once, others = split_repeated(df, ["k"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("c", 1)]
    assert sorted(map(tuple, others.collect()), key=str) == [("b", 1), ("b", 2), (None, 1), (None, 1)]
    once, others = split_repeated(df, ["k"], max_repeated=1)
    assert once is None and others.count() == 6
