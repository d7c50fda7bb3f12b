"""Long and wide layouts of per-variant measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.clean import col


def unpivot_stages(
    df: DataFrame,
    ids: Sequence[str],
    stages: Sequence[str],
    names: Sequence[str] | None = None,
    stage_col: str = "stage",
    value_col: str = "seconds",
) -> DataFrame:
    """One row per id and stage instead of one column per stage.

    ``names`` gives the stage labels (defaults to the column names).
    """
    names = list(names or stages)
    renamed = df.select(*[col(i) for i in ids], *[col(s).alias(n) for s, n in zip(stages, names)])
    return renamed.unpivot(list(ids), names, stage_col, value_col)


def pivot_variants(
    df: DataFrame,
    keys: Sequence[str],
    variant: str,
    value: str,
    variants: Sequence[str],
) -> DataFrame:
    """One column per listed variant holding its value; a missing variant is null.

    The variant list is explicit, so Spark does not run a job to find the
    distinct values, and other variants are ignored.
    """
    return df.groupBy(*[col(k) for k in keys]).agg(
        *[F.max(F.when(col(variant) == F.lit(v), col(value))).alias(v) for v in variants]
    )
