"""Approximate heavy hitters per group in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.clean import col


def approx_top_items(
    df: DataFrame,
    group: str,
    item: str,
    k: int = 3,
    max_tracked: int = 2048,
    out: str = "count",
) -> DataFrame:
    """Approximately the ``k`` most frequent items per group, with estimated counts.

    Uses Spark's ``approx_top_k`` aggregate, a frequent-items sketch that tracks
    at most ``max_tracked`` items per group whatever the input size. Sketches are
    built per task and merged, so a dominant group never gathers its rows in one
    place. Count errors stay within about ``3.5 / max_tracked`` of the group's
    rows; below that many distinct items per group the counts are exact.
    """
    top = df.groupBy(col(group)).agg(
        F.call_function("approx_top_k", col(item), F.lit(k), F.lit(max_tracked)).alias("_top")
    )
    return top.select(col(group), F.explode("_top").alias("_t")).select(
        col(group), F.col("_t.item").alias(item), F.col("_t.count").cast("bigint").alias(out)
    )
