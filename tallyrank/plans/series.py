"""Daily dose series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.dates import parse_day
from tallyrank.operators.aggregate import count_by
from tallyrank.functions.labels import label_regex
from tallyrank.operators.clean import STATE, VACCINE, col
from tallyrank.operators.dedup import latest_values
from tallyrank.plans.rankings import GROUP_COL


def daily_pairs(doses: DataFrame, group: str = GROUP_COL, day: str = "applied_date", keep: Sequence[str] = ()) -> DataFrame:
    """``(state, applied_on)`` per dose with a state and a parseable application day, and the columns to ``keep``."""
    keyed = doses.where(col(group).isNotNull()).select(
        F.upper(col(group)).alias(STATE), parse_day(col(day)).alias("applied_on"), *[col(c) for c in keep]
    )
    return keyed.where(F.col("applied_on").isNotNull())


def daily_doses_by_state(doses: DataFrame) -> DataFrame:
    """Doses per state and application day; days without doses have no row."""
    return count_by(daily_pairs(doses), [STATE, "applied_on"], out="doses")


def daily_patient_sketches(doses: DataFrame, patient: str = "patient_key", precision: int = 14) -> DataFrame:
    """``(state, applied_on, patients)``: a summary of each day's distinct patients, to be written and reused.

    A summary is a HyperLogLog sketch of at most ``2 ** precision`` bytes, however many doses a day
    has. Sketches of any days can be merged, and a patient in several of them still counts once. The
    standard error is 0.8 percent at precision 14. Few patients are counted exactly.
    """
    daily = daily_pairs(doses, keep=[patient])
    return daily.groupBy(STATE, "applied_on").agg(F.hll_sketch_agg(col(patient), F.lit(precision)).alias("patients"))


def patients_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct patients per state in each month, in the twelve months that end with it, and to date.

    Reads the summaries of :func:`daily_patient_sketches` alone. Months without doses have no row.
    """
    monthly = sketches.groupBy(STATE, F.trunc("applied_on", "month").alias("month")).agg(F.hll_union_agg("patients").alias("patients"))
    months = Window.partitionBy(STATE).orderBy(F.year("month") * 12 + F.month("month"))
    until = lambda first: F.hll_sketch_estimate(F.hll_union_agg("patients").over(months.rangeBetween(first, 0)))
    return monthly.select(
        STATE,
        "month",
        F.hll_sketch_estimate("patients").alias("patients_month"),
        until(-11).alias("patients_year"),
        until(Window.unboundedPreceding).alias("patients_to_date"),
    )


def late_doses_by_month(doses: DataFrame, late_after_days: int = 30, day: str = "applied_date") -> DataFrame:
    """Per application month: doses with a parseable day, those that landed more
    than ``late_after_days`` days after it, and their percentage.

    Sizes how much of each month a report run soon after the month would miss.
    """
    dated = doses.select(
        parse_day(col(day)).alias("applied_on"), F.to_date(F.col("ingested_at")).alias("landed_on")
    ).where(F.col("applied_on").isNotNull())
    late = F.datediff(F.col("landed_on"), F.col("applied_on")) > F.lit(late_after_days)
    monthly = dated.groupBy(F.trunc("applied_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("doses"), F.count_if(late).alias("late_doses")
    )
    return monthly.withColumn(
        "late_share_pct", F.col("late_doses").cast("double") * F.lit(100.0) / F.col("doses")
    ).orderBy("month")


def monthly_doses_by_vaccine(doses: DataFrame, group: str = GROUP_COL, item: str = "vacina_nome") -> DataFrame:
    """Doses per application month and vaccine under the regex profile; rows
    without a parseable application day are left out.

    Rows are counted per raw (label, day) first, so the label pattern and the
    day parsing run once per distinct pair.
    """
    usable = doses.where(col(group).isNotNull() & col(item).isNotNull())
    raw = count_by(usable, [item, "applied_date"])
    keyed = raw.select(
        F.trunc(parse_day(F.col("applied_date")), "month").alias("month"),
        label_regex(col(item)).alias(VACCINE),
        "count",
    ).where(F.col("month").isNotNull())
    return keyed.groupBy("month", VACCINE).agg(F.sum("count").cast("bigint").alias("doses")).orderBy("month", VACCINE)


def patient_dose_intervals(doses: DataFrame, patient: str = "patient_key", day: str = "applied_date") -> DataFrame:
    """Per patient: doses, first and last application day, and the shortest and
    longest gap in days between consecutive doses (null with a single dose).

    Counts the current version of each record (re-sent and repeated rows once)
    with a parseable application day. The window and the final aggregate share
    one partitioning by patient, and a patient holds only a few doses. Only the
    patient and the day are shuffled for them: doses of one day are zero days
    apart in any order.
    """
    current = latest_values(doses, "record_id", "ingested_at", [patient, day])
    dated = current.select(col(patient), parse_day(col(day)).alias("applied_on")).where(F.col("applied_on").isNotNull())
    w = Window.partitionBy(col(patient)).orderBy("applied_on")
    gaps = dated.withColumn("_gap", F.datediff(F.col("applied_on"), F.lag("applied_on").over(w)))
    return gaps.groupBy(col(patient)).agg(
        F.count(F.lit(1)).alias("n_doses"),
        F.min("applied_on").alias("first_applied"),
        F.max("applied_on").alias("last_applied"),
        F.min("_gap").alias("min_gap_days"),
        F.max("_gap").alias("max_gap_days"),
    )


def second_dose_share_by_state(
    doses: DataFrame, patient: str = "patient_key", group: str = GROUP_COL, day: str = "applied_date"
) -> DataFrame:
    """Per state, patients and the percentage of them with at least two doses.

    Counts the current version of each record with a parseable application day.
    A patient belongs to the upper-cased residence state of their first dose
    (earliest day, then smallest record id); null when that dose has no state.
    Patients are aggregated per key, then states; no window is needed.
    """
    current = latest_values(doses, "record_id", "ingested_at", [patient, group, day])
    dated = current.select(
        col(patient), "record_id", F.upper(col(group)).alias(STATE), parse_day(col(day)).alias("applied_on")
    ).where(F.col("applied_on").isNotNull())
    per_patient = dated.groupBy(col(patient)).agg(
        F.count(F.lit(1)).alias("n_doses"),
        F.min_by(STATE, F.struct("applied_on", "record_id")).alias(STATE),
    )
    per_state = per_patient.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("n_doses") >= 2).alias("patients_with_second"),
    )
    return per_state.withColumn(
        "share_pct", F.col("patients_with_second").cast("double") * F.lit(100.0) / F.col("patients")
    ).orderBy(STATE)
