"""Attributes that hold for a period: each row gets the values that were valid on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.clean import col
from tallyrank.operators.layout import MAX_BROADCAST_ROWS, broadcast_if_small

NAMES = ("_valid_key", "_valid_from", "_valid_to", "_valid_bin")
OPEN_START, OPEN_END = "0001-01-01", "9999-12-31"


def attach_valid(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    day: str,
    start: str = "valid_from",
    end: str = "valid_to",
    bin_days: int = 366,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-joins the attributes that ``dim`` gives ``key`` on the date ``day``; no row is lost or repeated.

    A row of ``dim`` holds from ``start`` up to, but not including, ``end``; a null leaves that side open.
    A period ends at the latest when the key's next one starts. Of periods that start together, the one that
    ends last counts, then the one with the largest attributes. Rows without a valid period, key or day get
    null attributes.

    Both sides meet by key and time bin, so the join hashes or sorts, and a key with many rows is spread over
    its bins. ``df`` is read once more for its first and last day, which bound the bins of open periods.
    """
    attributes = [c for c in dim.columns if c not in (key, start, end)]
    clashing = sorted({*attributes, *NAMES} & set(df.columns))
    if clashing:
        raise ValueError(f"columns on both sides: {clashing}")
    first, last = df.agg(F.min(col(day)), F.max(col(day))).first()
    lowest, highest = F.lit(str(first or OPEN_START)).cast("date"), F.date_add(F.lit(str(last or OPEN_START)).cast("date"), 1)

    periods = dim.where(col(key).isNotNull()).select(
        col(key).alias("_valid_key"),
        F.coalesce(col(start), F.lit(OPEN_START).cast("date")).alias("_valid_from"),
        F.struct(F.coalesce(col(end), F.lit(OPEN_END).cast("date")).alias("to"), F.struct(F.lit(1), *map(col, attributes)).alias("values")).alias("_period"),
    )
    periods = periods.groupBy("_valid_key", "_valid_from").agg(F.max("_period").alias("_period"))
    next_start = F.lead("_valid_from").over(Window.partitionBy("_valid_key").orderBy("_valid_from"))
    clipped = periods.select(
        "_valid_key",
        F.greatest("_valid_from", lowest).alias("_valid_from"),
        F.least("_period.to", next_start, highest).alias("_valid_to"),
        *[F.col("_period.values")[c].alias(c) for c in attributes],
    ).where(F.col("_valid_from") < F.col("_valid_to"))

    time_bin = lambda date: F.floor(F.unix_date(date) / bin_days)
    bins = F.sequence(time_bin(F.col("_valid_from")), time_bin(F.date_sub("_valid_to", 1)))
    right = broadcast_if_small(clipped.withColumn("_valid_bin", F.explode(bins)), max_broadcast_rows)
    is_valid = (
        (col(key) == F.col("_valid_key"))
        & (time_bin(col(day)) == F.col("_valid_bin"))
        & (col(day) >= F.col("_valid_from"))
        & (col(day) < F.col("_valid_to"))
    )
    return df.join(right, is_valid, "left").drop(*NAMES)
