"""Grouped counts, sums, shares and per-group winners.

All of these are hash aggregates with a partial (map-side) step, so a hot key
such as one state holding a quarter of the rows is combined inside each task
before the shuffle and never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.clean import col


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def row_count(df: DataFrame, out: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def count_by(df: DataFrame, keys: str | Sequence[str], out: str = "count") -> DataFrame:
    """Rows per distinct key; every row counts, duplicates included."""
    return df.groupBy(*[col(k) for k in _cols(keys)]).agg(F.count(F.lit(1)).alias(out))


def sum_by(df: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """Sum of ``value`` per non-null ``key``; rows with a null key are left out."""
    return (
        df.where(col(key).isNotNull())
        .groupBy(col(key))
        .agg(F.sum(col(value)).cast("bigint").alias(out or value))
    )


def share_of_total(df: DataFrame, value: str, out: str = "share_pct") -> DataFrame:
    """Adds each row's percentage of the column total.

    The total is a scalar subquery over the same plan. It is not a cross join:
    Spark runs it once, reuses the exchange it shares with the main plan, and
    inlines the one value.
    """
    total = df.agg(F.sum(col(value)).cast("double")).scalar()
    return df.withColumn(out, F.try_divide(col(value).cast("double") * F.lit(100.0), total))


def first_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``, which must be total within a key.

    ``dropDuplicates`` keeps an arbitrary row; this keeps a defined one. Spark
    plans ``row_number() = 1`` as a group limit that also trims each partition
    before the shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*[col(k) for k in _cols(keys)]).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def winner_per_group(
    df: DataFrame, keys: str | Sequence[str], candidate: str, value: str, order: str
) -> DataFrame:
    """Per group, the candidate with the least value; ties go to the least ``order``."""
    return df.groupBy(*[col(k) for k in _cols(keys)]).agg(
        F.min_by(col(candidate), F.struct(col(value), col(order))).alias("winner")
    )
