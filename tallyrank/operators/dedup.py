"""Keeping the current version of re-sent records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.clean import col
from tallyrank.operators.layout import scratch_path, write_table

# Hashes of repeated keys that are broadcast at most: some 200 MB in memory.
MAX_REPEATED = 4_000_000


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` (a column or several): the greatest ``version``.

    Rows tied on key and version resolve to the smallest by ``tiebreak`` (default:
    every other column in table order), ascending with nulls first, so the result
    never depends on row order. The shuffle is on the key, which is spread evenly;
    Spark trims each partition to one row per key before shuffling.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in (*keys, version)]
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(version).desc(), *[col(c).asc_nulls_first() for c in tiebreak])
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def split_repeated(df: DataFrame, keys: Sequence[str], max_repeated: int = MAX_REPEATED) -> tuple[DataFrame | None, DataFrame]:
    """The rows whose ``keys`` stand in no other row, and all others.

    Where most keys are unique, most rows then need no shuffle to be compared: only a hash of each key is
    shuffled to find the repeated ones. Those hashes are written under the shared checkpoint folder. With
    more than ``max_repeated`` of them, all rows count as others and the first part is None. Rows whose
    keys merely share a hash are among the others too.
    """
    place = F.xxhash64(*[col(k) for k in keys])
    hashes = df.groupBy(place.alias("_hash")).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_hash")
    repeated = write_table(hashes, scratch_path(df.sparkSession, "repeated-keys"))
    if repeated.count() > max_repeated:
        return None, df
    same = place == F.col("_hash")
    return df.join(F.broadcast(repeated), same, "left_anti"), df.join(F.broadcast(repeated), same, "left_semi")


def latest_values(df: DataFrame, key: str, version: str, columns: Sequence[str]) -> DataFrame:
    """``key`` and ``columns`` of the rows that :func:`latest_per_key` keeps.

    Rows whose key is unique are kept where they are; only the others are shuffled and compared.
    """
    once, others = split_repeated(df, [key])
    latest = _latest_of_repeated(others, key, version, columns, few=once is not None)
    return latest if once is None else once.select(col(key), *[col(c) for c in columns]).unionByName(latest)


def _latest_of_repeated(df: DataFrame, key: str, version: str, columns: Sequence[str], few: bool) -> DataFrame:
    """As :func:`latest_values`, for keys with several rows.

    Only these columns are shuffled. Whole rows are compared for those keys alone
    whose newest rows differ in ``columns``. With ``few`` keys those are broadcast, so
    no other whole row is shuffled, and none is read where no key has such rows.
    """
    values = F.struct(*[col(c) for c in columns])
    newest = (
        df.select(col(key), col(version), values.alias("_values"))
        .repartition(col(key))
        .groupBy(col(key), col(version))
        .agg(F.min("_values").alias("_least"), F.max("_values").alias("_most"))
        .groupBy(col(key))
        .agg(F.max(F.struct(col(version), "_least", "_most")).alias("_newest"))
    )
    agree = F.col("_newest._least").eqNullSafe(F.col("_newest._most"))
    tied = newest.where(~agree).select(col(key).alias("_key"))
    if few:
        tied = F.broadcast(tied)
    rest = latest_per_key(df.join(tied, col(key).eqNullSafe(F.col("_key")), "left_semi"), key, version)
    return newest.where(agree).select(col(key), "_newest._least.*").unionByName(rest.select(col(key), *[col(c) for c in columns]))
