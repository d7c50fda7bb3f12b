"""A kept table of current records, into which new loads are merged.

The table is stored in buckets by record key. A merge shuffles the new loads to these buckets and
joins them there, so the kept records are read and rewritten but never shuffled. Loads that wait
together are merged in order in one pass: the table is written once, and marks for each row the load
that brought it and the load that superseded it, so it still shows the records after each of them.

A folder holds the versions of the table and a log with one entry per load. The entries of a pass, a
single small file written last, name the version that they complete. A stop before that leaves the
earlier version in force, and the loads are merged when they come again; a load that has its entry is
skipped. Versions that the same run has replaced are deleted; others that the log no longer needs can be.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.operators.clean import col, quote_name
from tallyrank.operators.dedup import latest_per_key
from tallyrank.operators.layout import delete_own_folder, path_exists

LOG_COLUMNS = ["load_month", "load_rows", "new_records", "replaced_records", "unchanged_records", "total_records"]
LOG_SCHEMA = "number int, version string, buckets int, load_month date, " + ", ".join(f"{c} long" for c in LOG_COLUMNS[1:])

# Of each stored row: the load that brought it (null: one before the last pass), the load that superseded
# it (null: none), what that first load did to the record, and the rows that it had for it.
MARKS = "_load date, _until date, _change string, _rows long"


class RecordStore:
    """Current records under ``folder``: one row per ``key``, that of the greatest ``version``.

    Rows of one key and version resolve as in :func:`latest_per_key`. ``buckets`` is the number of files
    and tasks of a new table, for files of up to about a gigabyte; a table that exists keeps its own.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str = "record_id", version: str = "ingested_at", buckets: int = 64):
        self.spark, self.folder, self.key, self.version, self.buckets = spark, folder.rstrip("/"), key, version, buckets
        self._own: set[str] = set()
        self._known: tuple[str | None, dict] | None = None

    def log(self) -> DataFrame | None:
        """One row per merged load, or None before the first."""
        path = f"{self.folder}/log"
        return self.spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(self.spark, path) else None

    def _state(self) -> tuple[str | None, dict]:
        """Folder of the current version, and the records after each load that it holds; read once, then kept up by merges."""
        if self._known is None:
            log = self.log()
            entries = [] if log is None else sorted(log.select("number", "version", "buckets", "load_month", "total_records").collect())
            if entries:
                self.buckets = entries[0].buckets
            self._known = entries[-1].version if entries else None, {e.load_month: e.total_records for e in entries}
        return self._known

    def current(self, after: date | None = None) -> DataFrame | None:
        """The current records, or None before the first load. ``after``: as one of the loads merged last left them."""
        version, _ = self._state()
        if version is None:
            return None
        rows = self.spark.read.parquet(f"{self.folder}/{version}")
        held = F.col("_until").isNull()
        if after is not None:
            held = (F.col("_load").isNull() | (F.col("_load") <= F.lit(after))) & (held | (F.col("_until") > F.lit(after)))
        return rows.where(held).drop("_load", "_until", "_change", "_rows")

    def merged(self, kept: DataFrame | None, loads: DataFrame, load: Column | None = None) -> DataFrame:
        """Per key and load the row that was current ``_before`` and the one that is ``_now``, with the ``MARKS``; ``_old`` is the kept row.

        ``load`` tells the load of each row (default: all are one). Later loads have greater versions.
        """
        key, rest = self.key, [c for c in loads.columns if c not in (self.key, self.version)]
        whole = F.struct(col(self.version), F.struct(*[col(c) for c in rest]).alias("rest"))
        placed = loads.withColumn("_load", F.lit(None).cast("date") if load is None else load).repartition(self.buckets, col(key))
        counted = placed.withColumn("_rows", F.count("*").over(Window.partitionBy(col(key), "_load")))
        newest = latest_per_key(counted, [key, "_load"], self.version, rest).select(col(key).alias("_key"), "_load", whole.alias("_new"), "_rows")
        in_order = Window.partitionBy("_key").orderBy("_load")
        new = newest.select("*", F.lag("_new").over(in_order).alias("_last"), F.lead("_load").over(in_order).alias("_until"))
        if kept is None:
            both = new.select(F.col("_key").alias(key), F.lit(None).cast(new.schema["_new"].dataType).alias("_old"), *new.columns[1:])
        else:
            old = kept.select(col(key).alias("_old_key"), whole.alias("_old"))
            both = old.join(new, F.col("_old_key") == F.col("_key"), "full").select(F.coalesce("_old_key", "_key").alias(key), "_old", *new.columns[1:])

        def current(row: str) -> Column:
            newer = F.col("_old").isNull() | (F.col(f"{row}.{quote_name(self.version)}") > F.col(f"_old.{quote_name(self.version)}")) | (
                (F.col(f"{row}.{quote_name(self.version)}") == F.col(f"_old.{quote_name(self.version)}")) & (F.col(f"{row}.rest") < F.col("_old.rest")))
            return F.when(F.col(row).isNotNull() & newer, F.col(row)).otherwise(F.col("_old"))

        states = both.select("*", current("_last").alias("_before"), current("_new").alias("_now"))
        change = F.when(F.col("_new").isNull(), None).when(F.col("_before").isNull(), "new").when(
            F.col("_now.rest").eqNullSafe(F.col("_before.rest")), "unchanged").otherwise("replaced")
        return states.select(col(key), "_old", F.col("_last").isNull().alias("_first"), "_now", "_load", "_until", change.alias("_change"), "_rows")

    def merge(self, load_month: date, load: DataFrame) -> None:
        """Merges the rows of one load; does nothing if it is in the log."""
        self.merge_all([load_month], load, F.lit(load_month))

    def merge_all(self, months: Sequence[date], loads: DataFrame, load: Column) -> None:
        """Merges several loads in order, in one pass. ``load`` tells the month of each row; those in the log are skipped.

        Every row's month is among ``months``, and later months have greater versions.
        """
        before, done = self._state()
        waiting = sorted(set(months) - set(done))
        if not waiting:
            return
        if len(waiting) < len(set(months)):
            loads = loads.where(load.isin(waiting))
        kept_table, new_table = _table_name(), _table_name()
        both = self.merged(None if before is None else self.table(before, loads, kept_table), loads, load)
        marks = ["_load", "_until", "_change", "_rows"]
        row = F.struct("_now", *marks)
        if before is not None:  # a kept row stays as it was until the first load that has its record
            none = [F.lit(None).cast(both.schema[c].dataType).alias(c) for c in marks]
            until = F.struct(F.col("_old").alias("_now"), none[0], F.col("_load").alias("_until"), *none[2:])
            row = F.explode(F.when(F.col("_first") & F.col("_old").isNotNull() & F.col("_load").isNotNull(), F.array(until, row)).otherwise(F.array(row)))
            both = both.select(col(self.key), row.alias("_row")).select(col(self.key), "_row.*")
        source = {self.key: quote_name(self.key), self.version: f"_now.{quote_name(self.version)}"}
        rows = both.select(*[F.col(source.get(c, f"_now.rest.{quote_name(c)}")).alias(c) for c in loads.columns], *marks)
        version = f"version-{uuid.uuid4().hex}"
        rows.write.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(new_table, format="parquet", path=f"{self.folder}/{version}")
        is_change = lambda kind: F.count_if(F.col("_change") == kind)
        counts = {
            r[0]: r[1:]
            for r in self.spark.read.parquet(f"{self.folder}/{version}").where(F.col("_load").isNotNull())
            .groupBy("_load").agg(F.sum("_rows"), is_change("new"), is_change("replaced"), is_change("unchanged")).collect()
        }
        total, entries = list(done.values())[-1] if done else 0, []
        for month in waiting:
            found = counts.get(month, (0, 0, 0, 0))
            total += found[1]
            entries.append((len(done) + len(entries), version, self.buckets, month, *found, total))
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        for name in (kept_table, new_table):  # their files stay
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if before in self._own:
            delete_own_folder(self.spark, f"{self.folder}/{before}")
        self._own.add(version)
        self._known = version, {**done, **{e[3]: e[-1] for e in entries}}

    def table(self, version: str, like: DataFrame, name: str) -> DataFrame:
        """The current records of a stored version, read as a table of the catalog so that Spark knows its buckets."""
        fields, key = ", ".join([*(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in like.schema), MARKS]), quote_name(self.key)
        self.spark.sql(
            f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{version}'")
        return self.spark.table(name).where(F.col("_until").isNull())


def _table_name() -> str:
    return f"tallyrank_records_{uuid.uuid4().hex}"


def merge_monthly_loads(store: RecordStore, records: DataFrame) -> DataFrame:
    """Merges the rows of each calendar month of ``version``, in order, and returns the log of all loads."""
    month = F.trunc(col(store.version), "month")
    months = sorted(r[0] for r in records.select(month.alias("month")).distinct().collect())
    _, done = store._state()
    if waiting := [m for m in months if m not in done]:
        first, after = F.lit(waiting[0]).cast("timestamp"), F.add_months(F.lit(waiting[-1]), 1).cast("timestamp")
        store.merge_all(waiting, records.where((col(store.version) >= first) & (col(store.version) < after) & month.isin(waiting)), month)
    return store.log().select(*LOG_COLUMNS).orderBy("load_month")
