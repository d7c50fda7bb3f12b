"""What each monthly load changed in the ranking of vaccines per state.

A stream keeps one count per state, vaccine and load month. It doesn't matter how the stream is cut
into batches, as a batch only raises counts. The changes of every load follow from these few counts,
so a consumer can fetch those after the last load it knows and apply them to its copy of the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.operators.aggregate import count_by
from tallyrank.operators.clean import STATE, VACCINE, clean_pairs, col
from tallyrank.plans.rankings import TOP_N
from tallyrank.streaming.counts import current_values

LOAD = "load_month"


def monthly_counts(doses: DataFrame, landed: str = "ingested_at", profile: str = "regex") -> DataFrame:
    """``(state, vaccine, load_month, count)`` of a stream or table of doses."""
    pairs = clean_pairs(doses, profile=profile, keep=[landed])
    return count_by(pairs.withColumn(LOAD, F.trunc(col(landed), "month")), [STATE, VACCINE, LOAD])


def counts_from_table(spark: SparkSession, table: str) -> DataFrame:
    """The monthly counts that a stream keeps in ``table``."""
    return current_values(spark, table, [STATE, VACCINE, LOAD], "count")


def change_feed(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per load, the rows of the top ``n`` (ties kept) that it added, changed or removed.

    ``count`` and ``rank`` are the new values, null for removed rows. Applying the changes of all loads
    up to a month to an empty table gives the ranking after that month.
    """
    by_state, by_pair = Window.partitionBy(STATE), Window.partitionBy(STATE, VACCINE)
    # A state's ranking can change only with a load that has doses of that state.
    loads = counts.select(STATE, LOAD).distinct().select(
        STATE, LOAD, F.row_number().over(by_state.orderBy(LOAD)).alias("number"), F.lead(LOAD).over(by_state.orderBy(LOAD)).alias("next_load"))
    totals = counts.select(
        STATE, VACCINE, F.col(LOAD).alias("since"), F.lead(LOAD).over(by_pair.orderBy(LOAD)).alias("until"),
        F.sum("count").over(by_pair.orderBy(LOAD)).alias("count"))
    holds = (F.col(LOAD) >= F.col("since")) & (F.col("until").isNull() | (F.col(LOAD) < F.col("until")))
    after_load = Window.partitionBy(STATE, LOAD).orderBy(F.desc("count"))
    ranked = totals.join(loads, STATE).where(holds).withColumn("rank", F.rank().over(after_load).cast("long")).where(F.col("rank") <= n)
    steps = by_pair.orderBy("number")
    rows = ranked.select("*", F.lag(F.struct("number", "count", "rank")).over(steps).alias("old"), F.lead("number").over(steps).alias("again"))
    stayed = F.coalesce(F.col("old.number") == F.col("number") - 1, F.lit(False))
    differs = ~stayed | (F.col("old.count") != F.col("count")) | (F.col("old.rank") != F.col("rank"))
    leaves = F.col("next_load").isNotNull() & ~F.coalesce(F.col("again") == F.col("number") + 1, F.lit(False))
    change = lambda load, kind, count, rank: F.struct(load.alias(LOAD), kind.alias("change"), count.cast("long").alias("count"), rank.cast("long").alias("rank"))
    entries = F.array(
        F.when(differs, change(F.col(LOAD), F.when(stayed, "changed").otherwise("added"), F.col("count"), F.col("rank"))),
        F.when(leaves, change(F.col("next_load"), F.lit("removed"), F.lit(None), F.lit(None))),
    )
    return rows.select(STATE, VACCINE, F.explode(F.array_compact(entries)).alias("c")).select(f"c.{LOAD}", STATE, VACCINE, "c.change", "c.count", "c.rank")
