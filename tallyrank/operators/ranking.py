"""Ranks, positions and top-N cuts within groups.

The inputs here are normally counts, already aggregated, so a window partition
holds one group's distinct items rather than its raw rows. When a rank or
position is compared with a literal ``n``, Spark plans a ``WindowGroupLimit``
that keeps at most ``n`` (tied) rows per group in every partition before the
shuffle, so even a dominant group sends only a few rows across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.clean import col


def _cols(names: str | Sequence[str]) -> list[Column]:
    names = [names] if isinstance(names, str) else list(names)
    return [col(n) for n in names]


def _window(group: str | Sequence[str], value: str, tiebreak: Sequence[str] = ()):
    order = [col(value).desc()] + [col(t).asc() for t in tiebreak]
    return Window.partitionBy(*_cols(group)).orderBy(*order)


def rank_in_group(df: DataFrame, group: str | Sequence[str], value: str = "count", out: str = "rank") -> DataFrame:
    """Competition rank by descending value: ties share a rank and leave gaps (1, 1, 3)."""
    return df.withColumn(out, F.rank().over(_window(group, value)).cast("bigint"))


def position_in_group(
    df: DataFrame,
    group: str | Sequence[str],
    value: str = "count",
    tiebreak: Sequence[str] = ("vaccine",),
    out: str = "position",
) -> DataFrame:
    """Unique position 1..n by descending value, ties broken by ``tiebreak`` ascending."""
    return df.withColumn(out, F.row_number().over(_window(group, value, tiebreak)).cast("bigint"))


def rows_at_group_max(df: DataFrame, group: str | Sequence[str], value: str = "count") -> DataFrame:
    """Rows whose value equals their group's maximum, so tied leaders all stay."""
    w = Window.partitionBy(*_cols(group))
    return df.withColumn("_max", F.max(col(value)).over(w)).where(col(value) == F.col("_max")).drop("_max")


def top_n_with_ties(df: DataFrame, group: str | Sequence[str], value: str = "count", n: int = 3) -> DataFrame:
    """Rows ranked ``<= n``; a group may return more than ``n`` rows when tied."""
    return rank_in_group(df, group, value).where(F.col("rank") <= F.lit(n))


def top_n_exact(
    df: DataFrame,
    group: str | Sequence[str],
    value: str = "count",
    n: int = 3,
    tiebreak: Sequence[str] = ("vaccine",),
) -> DataFrame:
    """At most ``n`` rows per group; a tie at the cut goes to the smaller ``tiebreak``."""
    return (
        position_in_group(df, group, value, tiebreak, out="_pos")
        .where(F.col("_pos") <= F.lit(n))
        .drop("_pos")
    )


def leader_per_group(
    df: DataFrame, group: str | Sequence[str], value: str = "count", tiebreak: Sequence[str] = ("vaccine",)
) -> DataFrame:
    """Exactly one leader per group: largest value, ties to the smaller ``tiebreak``."""
    return top_n_exact(df, group, value, 1, tiebreak)


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Total order over the result, e.g. ``[col('state'), col('rank')]``."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20) -> DataFrame:
    """The first ``k`` rows under ``order`` over the whole table.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k`` and
    only those are merged.
    """
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, order: Sequence[Column], n: int = 10, out: str = "position") -> DataFrame:
    """The first ``n`` rows in report order, numbered 1..n."""
    head = top_k(df, order, n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(out), *head.columns).orderBy(out)
