"""Keeping rankings and daily series current while records arrive.

Dose records land as files in a folder (Parquet, in ingestion order, batches of
any size). A stateful streaming aggregate keeps one count per key in Spark's
state store; each micro-batch appends the keys it changed, with their new
counts, to an update log, and rankings read the latest count per key with the
batch operators.

Exactly once: the file source logs which files each micro-batch read and the
state store versions its counts, both in the checkpoint folder. After a stop or
a lost executor, a restarted query resumes from the last committed batch, so no
file is lost or counted twice. A batch that re-runs rewrites only its own
folder of the log, with the same rows.

No watermark is set on purpose: a dose that lands months after its application
day still counts, and the state holds only one row per (state, vaccine) or
(state, day), which stays small however many doses arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyrank.operators.layout import child_numbers, create_marker, refuse_used_output
from tallyrank.operators.aggregate import count_by
from tallyrank.operators.clean import STATE, VACCINE, clean_pairs
from tallyrank.plans.rankings import GROUP_COL, ITEM_COL, TOP_N, ranked_top
from tallyrank.plans.series import daily_pairs

# Files older than this, relative to the newest file seen, would be ignored by
# default (a week); a late delivery must still count.
MAX_FILE_AGE = "36500d"

BATCH = "batch_id"


def read_arrivals(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """The landing folder as a stream of Parquet files with a fixed schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def pair_counts(stream: DataFrame, profile: str = "regex", group: str = GROUP_COL, item: str = ITEM_COL) -> DataFrame:
    """Streaming ``(state, vaccine, count)`` under a cleaning profile."""
    return count_by(clean_pairs(stream, group, item, profile), [STATE, VACCINE])


def daily_counts(stream: DataFrame) -> DataFrame:
    """Streaming ``(state, applied_on, doses)``, late rows included."""
    return count_by(daily_pairs(stream), [STATE, "applied_on"], out="doses")


def run_to_table(aggregate: DataFrame, table: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Runs a streaming aggregate over everything available now, appending the
    keys each micro-batch changed, with their new values, to
    ``<table>/batch_id=<n>``.

    The table is a log of updates: the current value of a key is the one from
    its latest batch (see :func:`current_values`), so it grows with what changes
    per batch, not with the whole aggregate per batch. A batch that re-runs
    after a failure rewrites only its own folder. Call again with the same
    checkpoint to pick up files that landed since.
    """

    refuse_used_output(aggregate.sparkSession, table, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _snapshots(table: str) -> str:
    return f"{table}/_snapshots"  # Spark skips names with a leading underscore when it reads the log


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """The last batch that a complete snapshot covers, and its folder; (-1, None) without one."""
    covered = child_numbers(spark, _snapshots(table), "complete-")
    return (covered[-1], f"{_snapshots(table)}/upto-{covered[-1]}") if covered else (-1, None)


def _updates(spark: SparkSession, table: str, batches: list[int]) -> DataFrame:
    folders = [f"{table}/{BATCH}={n}" for n in batches]
    return spark.read.option("basePath", table).parquet(*folders).withColumn(BATCH, F.col(BATCH).cast("bigint"))


def _latest_updates(spark: SparkSession, table: str, keys: list[str], value: str, last: int | None = None) -> DataFrame:
    """The latest value of each key and its batch, from the newest snapshot and the batches after it."""
    covered, snapshot = _latest_snapshot(spark, table)
    later = [n for n in child_numbers(spark, table, f"{BATCH}=") if n > covered and (last is None or n <= last)]
    parts = [spark.read.parquet(snapshot)] if snapshot else []
    if later or not parts:
        parts.append(_updates(spark, table, later))
    log = reduce(DataFrame.unionByName, [p.select(*keys, value, BATCH) for p in parts])
    return log.groupBy(*keys).agg(F.max_by(F.col(value), F.col(BATCH)).alias(value), F.max(BATCH).alias(BATCH))


def compact(spark: SparkSession, table: str, checkpoint: str, keys: list[str], value: str) -> int:
    """Writes a snapshot of an update log's current values; returns the last batch it covers, -1 for none.

    Readers take the newest snapshot and the batches after it, so reads cost the same however many batches
    there were. Only batches that ``checkpoint`` lists as committed are covered: they never change again. A
    snapshot counts from the moment its marker file exists, which is written last; one that was cut short is
    ignored and written again. Nothing is deleted: the owner of the table may remove covered batches and all
    snapshots but the newest. Run one compaction of a table at a time.
    """
    committed = child_numbers(spark, f"{checkpoint}/commits", "")
    covered, _ = _latest_snapshot(spark, table)
    if not committed or committed[-1] <= covered:
        return covered
    last = committed[-1]
    _latest_updates(spark, table, keys, value, last).write.mode("overwrite").parquet(f"{_snapshots(table)}/upto-{last}")
    create_marker(spark, f"{_snapshots(table)}/complete-{last}")
    return last


def current_values(spark: SparkSession, table: str, keys: list[str], value: str) -> DataFrame:
    """The latest value of every key in an update log kept by :func:`run_to_table`."""
    return _latest_updates(spark, table, keys, value).select(*keys, value)


def ranked_from_table(spark: SparkSession, table: str, n: int = TOP_N) -> DataFrame:
    """The flagship ranking over the pair counts kept by :func:`run_to_table`."""
    return ranked_top(current_values(spark, table, [STATE, VACCINE], "count"), n)


def daily_from_table(spark: SparkSession, table: str) -> DataFrame:
    """The daily series kept by :func:`run_to_table`."""
    return current_values(spark, table, [STATE, "applied_on"], "doses").select(STATE, "applied_on", "doses")
