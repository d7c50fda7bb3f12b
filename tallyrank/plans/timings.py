"""Stage timings of ranking runs: long form, engine comparison and win counts.

A timing log has one row per run and engine, with read, transform and aggregate
seconds. Logged copies of a row repeat one measurement and are used once, and
an unrecorded stage counts as zero seconds.
"""

from __future__ import annotations

from math import exp, lgamma, log, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.formatting import stage_total

ENGINES: tuple[str, ...] = ("spark", "pandas", "python")
# Stage label and the timing column it reads, in report order.
STAGES: tuple[tuple[str, str], ...] = (("Read", "read_s"), ("Transform", "transform_s"), ("Aggregate", "aggregate_s"))
TOTAL = "Total"
# Input sizes, in bytes, up to which an engine is recommended.
SIZE_LIMITS: tuple[int, ...] = (2_684_354_560, 5_368_709_120, 10_737_418_240)


def stage_seconds_long(timings: DataFrame) -> DataFrame:
    """One row per distinct (run_id, engine) and stage, the total included."""
    once = timings.groupBy("run_id", "engine").agg(*[F.max(c).alias(c) for _, c in STAGES])
    secs = [F.coalesce(F.col(c), F.lit(0.0)) for _, c in STAGES]
    rows = [F.struct(F.lit(name).alias("stage"), s.alias("seconds")) for (name, _), s in zip(STAGES, secs)]
    rows.append(F.struct(F.lit(TOTAL).alias("stage"), stage_total([F.col(c) for _, c in STAGES]).alias("seconds")))
    return once.select("run_id", "engine", F.explode(F.array(*rows)).alias("_s")).select(
        "run_id", "engine", "_s.stage", "_s.seconds"
    )


def _winner(seconds: dict[str, Column]) -> Column:
    """The present engine with the least seconds; ties go to the earlier engine in ENGINES."""
    entries = [
        F.when(seconds[e].isNotNull(), F.struct(seconds[e].alias("s"), F.lit(i).alias("o"), F.lit(e).alias("e")))
        for i, e in enumerate(ENGINES)
    ]
    return F.array_min(F.filter(F.array(*entries), lambda x: x.isNotNull()))["e"]


def stage_timing_comparison(timings: DataFrame) -> DataFrame:
    """Engines side by side per run and stage, with the fastest present engine.

    One aggregate per run gathers every engine's stages (copies collapse because
    they are equal), and the four stage rows are then built with expressions, so
    the log is shuffled once.
    """
    aggs = []
    for e in ENGINES:
        is_e = F.col("engine") == F.lit(e)
        aggs.append(F.max(F.when(is_e, F.lit(True))).alias(f"has_{e}"))
        aggs.extend(F.max(F.when(is_e, F.col(c))).alias(f"{e}_{c}") for _, c in STAGES)
    per_run = timings.where(F.col("engine").isin(*ENGINES)).groupBy("run_id").agg(*aggs)

    def seconds(e: str, cols: list[str]) -> Column:
        return F.when(F.col(f"has_{e}"), stage_total([F.col(f"{e}_{c}") for c in cols]))

    stage_rows = []
    for name, cols in [(n, [c]) for n, c in STAGES] + [(TOTAL, [c for _, c in STAGES])]:
        secs = {e: seconds(e, cols) for e in ENGINES}
        stage_rows.append(
            F.struct(F.lit(name).alias("stage"), *[secs[e].alias(e) for e in ENGINES], _winner(secs).alias("winner"))
        )
    return per_run.select("run_id", F.explode(F.array(*stage_rows)).alias("_s")).select("run_id", "_s.*")


def run_winner_counts(comparison: DataFrame, min_engines: int = 2) -> DataFrame:
    """Wins per stage and engine over runs where at least ``min_engines`` engines ran."""
    present = sum(F.col(e).isNotNull().cast("int") for e in ENGINES)
    compared = comparison.where(present >= F.lit(min_engines))
    return compared.groupBy("stage", "winner").agg(F.count(F.lit(1)).alias("wins")).orderBy("stage", "winner")


def spark_speedup_by_input_size(timings: DataFrame) -> DataFrame:
    """How many times faster Spark is than each other engine, by the input size's limit.

    Only runs that both engines measured count. ``size_limit`` is null above the largest limit;
    ``speedup`` is the median over the runs, below 1 where Spark is slower.
    """
    once = timings.groupBy("run_id", "engine").agg(*[F.max(c).alias(c) for _, c in STAGES], F.max("input_bytes").alias("input_bytes"))
    totals = once.select("run_id", "engine", "input_bytes", stage_total([F.col(c) for _, c in STAGES]).alias("total"))
    spark = totals.where((F.col("engine") == "spark") & (F.col("total") > 0)).select("run_id", "input_bytes", F.col("total").alias("spark_total"))
    others = totals.where(F.col("engine").isin(*[e for e in ENGINES if e != "spark"])).select("run_id", "engine", "total")
    limit = F.coalesce(*[F.when(F.col("input_bytes") <= size, F.lit(size)) for size in SIZE_LIMITS]).cast("bigint")
    return others.join(spark, "run_id").groupBy("engine", limit.alias("size_limit")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("spark_total") < F.col("total")).alias("spark_wins"),
        F.median(F.col("total") / F.col("spark_total")).alias("speedup"),
    )


def median_bounds(n: int, error: float = 0.05) -> int:
    """k, so that the k-th smallest and the k-th largest of ``n`` values enclose the true median with
    probability ``1 - error``; 0 if no two do.

    Each value lies below the median like a coin toss, so k is the largest number for which ``n``
    tosses give fewer than k heads with a probability of at most half the error.
    """
    # Further than ten standard deviations from the middle, nothing counts.
    k, below = max(0, int(n / 2 - 5 * sqrt(n))), 0.0
    while True:
        below += exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * log(2))
        if below > error / 2:
            return k
        k += 1


def engine_speed_verdicts(timings: DataFrame) -> DataFrame:
    """Per host and pair of engines, how many times faster the first is, and whether that may be chance.

    ``speedup`` is the median ratio of the total times over all runs that both measured on the host.
    ``low`` and ``high`` enclose the true median with 95 percent confidence, whatever the distribution;
    ``faster`` names an engine only if both lie on one side of 1.
    """
    once = timings.groupBy("host", "run_id", "engine").agg(*[F.max(c).alias(c) for _, c in STAGES])
    totals = once.groupBy("host", "run_id").agg(*[F.max(F.when(F.col("engine") == e, stage_total([F.col(c) for _, c in STAGES]))).alias(e) for e in ENGINES])
    pairs = [(e, r) for i, e in enumerate(ENGINES) for r in ENGINES[i + 1 :]]
    ratios = F.array(*[F.when(F.col(e) > 0, F.struct(F.lit(e).alias("engine"), F.lit(r).alias("rival"), (F.col(r) / F.col(e)).alias("ratio"))) for e, r in pairs])
    rows = totals.select("host", F.inline(F.array_compact(ratios))).where(F.col("ratio").isNotNull())
    group = ["host", "engine", "rival"]

    @F.pandas_udf("long")
    def bounds(runs: pd.Series) -> pd.Series:
        return runs.map(median_bounds)

    groups = rows.groupBy(*group).agg(F.count("*").alias("runs"), F.median("ratio").alias("speedup")).withColumn("k", bounds("runs"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("ratio"))).join(groups, group)
    at = lambda place: F.max(F.when(F.col("place") == place, F.col("ratio")))
    found = placed.groupBy(*group, "runs", "speedup").agg(at(F.col("k")).alias("low"), at(F.when(F.col("k") > 0, F.col("runs") + 1 - F.col("k"))).alias("high"))
    return found.withColumn("faster", F.when(F.col("low") > 1, F.col("engine")).when(F.col("high") < 1, F.col("rival")))
