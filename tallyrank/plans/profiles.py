"""Side-by-side views of the three cleaning profiles.

The profile comparisons read the source once: :func:`profile_counts` yields one
row per (profile, state, vaccine) from a single scan, and the per-profile cuts
run over that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.labels import label_delimiter, label_regex, label_regex_trim, strip_quotes
from tallyrank.functions.tokens import is_token
from tallyrank.operators.aggregate import count_by
from tallyrank.operators.clean import PROFILE, STATE, VACCINE
from tallyrank.plans.rankings import ITEM_COL, TOP_N, profile_counts

# The profile whose ranking keeps ties at the cut; the others cut exactly.
TIED_PROFILE = "regex"
COLUMN_OF_PROFILE = {"regex": "ranked", "regex_trim": "trimmed", "delimiter": "delimited"}


def profile_label_comparison(doses: DataFrame, item: str = ITEM_COL) -> DataFrame:
    """For each distinct raw label (null included), what each profile makes of it.

    Labels are counted first, so the three regular expressions run once per
    distinct label instead of once per dose. A profile's value is null where it
    drops a row for its label alone.
    """
    labels = count_by(doses.select(F.col(item).alias("raw_label")), ["raw_label"], out="n")
    raw = F.col("raw_label")
    return labels.select(
        "raw_label",
        F.when(raw.isNotNull(), label_regex(raw)).alias("regex_vaccine"),
        F.when(raw.isNotNull() & ~is_token(raw), label_regex_trim(raw)).alias("trimmed_vaccine"),
        F.when(raw.isNotNull() & (strip_quotes(raw) != F.lit("")), label_delimiter(raw)).alias("delimited_vaccine"),
        "n",
    )


def profile_top(counts: DataFrame, n: int) -> DataFrame:
    """Per (profile, state): the top ``n`` with ties for the tied profile, exactly ``n`` for the others."""
    group = Window.partitionBy(PROFILE, STATE)
    ranked = counts.withColumn("rank", F.rank().over(group.orderBy(F.col("count").desc()))).withColumn(
        "position", F.row_number().over(group.orderBy(F.col("count").desc(), F.col(VACCINE)))
    )
    keep = F.when(F.col(PROFILE) == F.lit(TIED_PROFILE), F.col("rank") <= n).otherwise(F.col("position") <= n)
    return ranked.where(keep)


def top3_profile_comparison(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Which (state, vaccine) pairs each profile's top ``n`` contains."""
    cut = profile_top(profile_counts(doses), n)
    return cut.groupBy(STATE, VACCINE).agg(
        *[
            F.max(F.col(PROFILE) == F.lit(p)).alias(f"in_{name}")
            for p, name in COLUMN_OF_PROFILE.items()
        ]
    ).orderBy(STATE, VACCINE)


def leader_profile_comparison(doses: DataFrame) -> DataFrame:
    """Each state's leader and its count under each profile (ties to the smaller label)."""
    counts = profile_counts(doses)
    w = Window.partitionBy(PROFILE, STATE).orderBy(F.col("count").desc(), F.col(VACCINE))
    leaders = counts.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1)
    names = {"regex": "regex", "regex_trim": "trimmed", "delimiter": "delimited"}
    aggs = []
    for p, name in names.items():
        aggs.append(F.max(F.when(F.col(PROFILE) == F.lit(p), F.col(VACCINE))).alias(f"{name}_leader"))
        aggs.append(F.max(F.when(F.col(PROFILE) == F.lit(p), F.col("count"))).alias(f"{name}_count"))
    return leaders.groupBy(STATE).agg(*aggs).orderBy(STATE)
