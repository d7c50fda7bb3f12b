"""Group leaders, regional roll-ups and shares, as the results chart shows them.

All region work happens after aggregation: counts are taken per state (a hash
aggregate with a map-side step) and the 27-entry region map is applied to the
few resulting rows as a literal map, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.formatting import percent_label
from tallyrank.functions.labels import display_label
from tallyrank.operators.aggregate import count_by, share_of_total, sum_by
from tallyrank.operators.clean import STATE, VACCINE, col
from tallyrank.operators.lookup import region_color, region_of
from tallyrank.operators.ranking import top_k, top_n_exact, top_n_with_ties
from tallyrank.plans.rankings import GROUP_COL, ITEM_COL, TOP_N

REGION = "region"


def vaccine_counts_with_region(counts: DataFrame) -> DataFrame:
    """Per-state counts with the state's region; unknown states keep a null region."""
    return counts.withColumn(REGION, region_of(F.col(STATE)))


def vaccine_counts_by_region(counts: DataFrame) -> DataFrame:
    """Doses per (region, vaccine); states outside the map are left out."""
    with_region = vaccine_counts_with_region(counts).where(F.col(REGION).isNotNull())
    return with_region.groupBy(REGION, VACCINE).agg(F.sum("count").cast("bigint").alias("count"))


def top_vaccines_by_region(region_counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` vaccines per region, ties kept, ordered by region and rank."""
    return (
        top_n_with_ties(region_counts, REGION, "count", n)
        .select(REGION, VACCINE, "count", "rank")
        .orderBy(REGION, "rank", VACCINE)
    )


def state_leaders_top(counts: DataFrame, k: int = 20) -> DataFrame:
    """Leader of each state (ties to the smaller label), the ``k`` largest, with
    region and display label; ordered by count descending, then state."""
    leaders = top_n_exact(counts, STATE, "count", 1, (VACCINE,))
    top = top_k(leaders, [F.col("count").desc(), F.col(STATE)], k)
    return top.select(
        STATE,
        VACCINE,
        "count",
        region_of(F.col(STATE)).alias(REGION),
        display_label(F.col(STATE), F.col(VACCINE)).alias("label"),
    ).orderBy(F.col("count").desc(), F.col(STATE))


def leader_colors(leaders: DataFrame) -> DataFrame:
    """Chart colour of each leader by region, the default colour when unmapped."""
    return leaders.select(STATE, REGION, region_color(F.col(REGION)).alias("color"))


def leader_share_by_region(counts: DataFrame) -> DataFrame:
    """Each state's largest count summed per region, with the region's percentage.

    Only the leaders' doses count, and unmapped states leave both numerator and
    denominator. Ordered by count descending.
    """
    per_state = counts.groupBy(STATE).agg(F.max("count").alias("count"))
    regional = sum_by(per_state.select(region_of(F.col(STATE)).alias(REGION), "count"), REGION, "count")
    return share_of_total(regional, "count").orderBy(F.col("count").desc(), REGION)


def leader_share_labels(shares: DataFrame) -> DataFrame:
    """Regional shares with a printable one-decimal percentage label."""
    return shares.withColumn("share_label", percent_label(F.col("share_pct")))


def usable_state_counts(doses: DataFrame, group: str = GROUP_COL, item: str = ITEM_COL) -> DataFrame:
    """Doses per upper-cased state over rows whose state and label are both present."""
    usable = doses.where(col(group).isNotNull() & col(item).isNotNull())
    return count_by(usable.select(F.upper(col(group)).alias(STATE)), [STATE])


def state_dose_share(doses: DataFrame) -> DataFrame:
    """Usable doses per state with each state's percentage of all usable doses."""
    return share_of_total(usable_state_counts(doses), "count").orderBy(F.col("count").desc(), STATE)


def dose_share_by_region(doses: DataFrame) -> DataFrame:
    """All usable doses per region (not only leaders'), with percentages;
    unmapped states are left out of numerator and denominator."""
    per_state = usable_state_counts(doses)
    regional = sum_by(per_state.select(region_of(F.col(STATE)).alias(REGION), "count"), REGION, "count")
    return share_of_total(regional, "count").orderBy(F.col("count").desc(), REGION)
