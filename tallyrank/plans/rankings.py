"""Top items per group: counts, ranks and top-N cuts over dose records.

Every pipeline has the same shape: a pruned, filtered scan (two columns, nulls
dropped at the Parquet reader), a hash aggregate on the raw (state, label)
strings whose partial step runs before the shuffle, the profile's key
expressions applied to that small table of distinct raw pairs, a second small
aggregate on the cleaned keys, and a window over the resulting count table. The
regular expressions therefore run once per distinct raw pair, not once per dose,
and every table after the scan grows with the number of distinct labels rather
than the number of doses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.aggregate import count_by
from tallyrank.operators.clean import PROFILE, STATE, VACCINE, clean_pairs, col, profile_pairs, profile_parts
from tallyrank.operators.ranking import (
    position_in_group,
    rank_in_group,
    rows_at_group_max,
    top_k,
    top_n_exact,
    top_n_with_ties,
)
from tallyrank.operators.sketch import approx_top_items

GROUP_COL = "residence_uf"
ITEM_COL = "vacina_nome"
TOP_N = 3


def raw_pair_counts(doses: DataFrame, group: str = GROUP_COL, item: str = ITEM_COL) -> DataFrame:
    """Rows per distinct raw (group, item) pair, both present.

    Every profile is a function of the raw pair, so counting raw pairs first lets
    the label expressions run once per distinct pair instead of once per dose.
    """
    both = col(group).isNotNull() & col(item).isNotNull()
    return doses.where(both).groupBy(col(group), col(item)).agg(F.count(F.lit(1)).alias("count"))


def vaccine_counts(
    doses: DataFrame, profile: str = "regex", group: str = GROUP_COL, item: str = ITEM_COL
) -> DataFrame:
    """``(state, vaccine, count)``: doses per cleaned pair; counts sum to the usable rows.

    Raw pairs are counted first (a hash aggregate with a map-side step), the
    profile's keys are derived on that small table, and the counts are summed
    per cleaned pair.
    """
    raw = raw_pair_counts(doses, group, item)
    cond, state, vaccine = profile_parts(col(group), col(item), profile)
    keyed = raw.where(cond).select(state.alias(STATE), vaccine.alias(VACCINE), "count")
    return keyed.groupBy(STATE, VACCINE).agg(F.sum("count").cast("bigint").alias("count"))


def profile_counts(
    doses: DataFrame,
    profiles: Sequence[str] = ("regex", "regex_trim", "delimiter"),
    group: str = GROUP_COL,
    item: str = ITEM_COL,
) -> DataFrame:
    """``(profile, state, vaccine, count)`` for several profiles from one scan,
    derived from the raw pair counts."""
    raw = raw_pair_counts(doses, group, item)
    pairs = profile_pairs(raw, group, item, profiles, keep=["count"])
    return pairs.groupBy(PROFILE, STATE, VACCINE).agg(F.sum("count").cast("bigint").alias("count"))


def ranked_top(counts: DataFrame, n: int = TOP_N, group: str = STATE, item: str = VACCINE) -> DataFrame:
    """Rows ranked ``<= n`` per group, ties kept, ordered by group, rank and item."""
    return (
        top_n_with_ties(counts, group, "count", n)
        .select(col(group), col(item), "count", "rank")
        .orderBy(col(group), "rank", col(item))
    )


def exact_top(counts: DataFrame, n: int = TOP_N, group: str = STATE, item: str = VACCINE) -> DataFrame:
    """At most ``n`` rows per group, a tie at the cut to the smaller item;
    ordered by group, count descending, item."""
    return (
        top_n_exact(counts, group, "count", n, (item,))
        .select(col(group), col(item), "count")
        .orderBy(col(group), F.col("count").desc(), col(item))
    )


def top_items(
    df: DataFrame,
    group: str = GROUP_COL,
    item: str = ITEM_COL,
    n: int = TOP_N,
    profile: str = "regex",
    ties: bool = True,
) -> DataFrame:
    """Top ``n`` items per group under a cleaning profile.

    With ``ties`` every item ranked ``<= n`` is kept (``state, vaccine, count,
    rank``); without, exactly ``n`` per group, a tie at the cut going to the
    smaller item (``state, vaccine, count``).
    """
    counts = vaccine_counts(df, profile, group, item)
    return ranked_top(counts, n) if ties else exact_top(counts, n)


def top_vaccines_ranked(doses: DataFrame, n: int = TOP_N, group: str = GROUP_COL, item: str = ITEM_COL) -> DataFrame:
    """Flagship: top ``n`` vaccines per state under profile ``regex``, ties kept."""
    return ranked_top(vaccine_counts(doses, "regex", group, item), n)


def top_vaccines_ranked_exact(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Exactly ``n`` vaccines per state under profile ``regex``, ties at the cut by label."""
    return exact_top(vaccine_counts(doses, "regex"), n)


def top_vaccines_trimmed(doses: DataFrame, n: int = TOP_N, group: str = GROUP_COL, item: str = ITEM_COL) -> DataFrame:
    """Exactly ``n`` vaccines per state under profile ``regex_trim`` (tokens as null)."""
    return exact_top(vaccine_counts(doses, "regex_trim", group, item), n)


def top_vaccines_delimited(doses: DataFrame, n: int = TOP_N, group: str = GROUP_COL, item: str = ITEM_COL) -> DataFrame:
    """Exactly ``n`` vaccines per state under profile ``delimiter``."""
    return exact_top(vaccine_counts(doses, "delimiter", group, item), n)


def top_vaccines_delimited_ties(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` vaccines per state under profile ``delimiter``, ties kept."""
    return ranked_top(vaccine_counts(doses, "delimiter"), n)


def vaccine_rank_in_state(counts: DataFrame) -> DataFrame:
    """Every (state, vaccine) with its competition rank, no cut-off."""
    return rank_in_group(counts, STATE, "count")


def vaccine_position_in_state(counts: DataFrame) -> DataFrame:
    """Every (state, vaccine) with a unique position, ties broken by label."""
    return position_in_group(counts, STATE, "count", (VACCINE,))


def state_leader_rows(counts: DataFrame) -> DataFrame:
    """All vaccines tied at their state's largest count."""
    return rows_at_group_max(counts, STATE, "count")


def first_leader_per_state(counts: DataFrame) -> DataFrame:
    """One leader per state: the largest count, a tie to the smaller label."""
    return top_n_exact(counts, STATE, "count", 1, (VACCINE,))


def national_top_vaccines(doses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` labels with most doses over all states (profile ``regex``)."""
    per_state = vaccine_counts(doses, "regex")
    counts = per_state.groupBy(VACCINE).agg(F.sum("count").cast("bigint").alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col(VACCINE)], k)


def top_vaccines_preview(ranked: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a ranking in report order, numbered from 1."""
    from tallyrank.operators.ranking import preview

    out = preview(ranked, [F.col(STATE), F.col("rank"), F.col(VACCINE)], n)
    return out.select("position", STATE, VACCINE, "count", "rank")


def top_items_per_group(
    doses: DataFrame, group: str, item: str, n: int = TOP_N, item_out: str | None = None
) -> DataFrame:
    """Top ``n`` raw item values per upper-cased group code, ties kept.

    Rows with a null group or item are dropped; the item is compared as written.
    """
    item_out = item_out or item
    pairs = doses.where(col(group).isNotNull() & col(item).isNotNull()).select(
        F.upper(col(group)).alias(STATE), col(item).alias(item_out)
    )
    return ranked_top(count_by(pairs, [STATE, item_out]), n, STATE, item_out)


def top_facilities_by_state(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` facilities giving most doses per residence state, ties kept.

    One mass site holds a large share of all rows; the partial aggregate folds it
    into one row per task before the shuffle, so it never skews a reducer.
    """
    pairs = doses.where(F.col(GROUP_COL).isNotNull()).select(
        F.upper(F.col(GROUP_COL)).alias(STATE), F.col("facility_key")
    )
    return ranked_top(count_by(pairs, [STATE, "facility_key"]), n, STATE, "facility_key")


def top_manufacturers_by_state(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` manufacturer names with most doses per state, names as written."""
    return top_items_per_group(doses, GROUP_COL, "manufacturer_name", n)


def top_vaccines_by_facility_state(doses: DataFrame, n: int = TOP_N) -> DataFrame:
    """Flagship ranking keyed by the facility's state instead of the residence state."""
    return top_vaccines_ranked(doses, n, group="facility_uf")


def approx_top_vaccines(doses: DataFrame, k: int = TOP_N, max_tracked: int = 2048) -> DataFrame:
    """Approximate top ``k`` vaccines per state from a bounded-size sketch per state."""
    pairs = clean_pairs(doses, profile="regex")
    return approx_top_items(pairs, STATE, VACCINE, k, max_tracked).orderBy(
        STATE, F.col("count").desc(), VACCINE
    )
