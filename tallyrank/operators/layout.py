"""Partition layout, materialisation and result hand-off.

None of these changes a result. :func:`rebalance` and :func:`materialize` are
opt-in: adaptive execution already sizes shuffles, and caching only pays when
several reports share one small intermediate table.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Largest per-file or per-split table joined by broadcast (one row per file or
# split of the input, so this bounds the input at about a million files).
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs on the small side only. A larger table is joined with a
    shuffle instead, where adaptive execution splits skewed partitions.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spreads rows evenly over ``n`` partitions (round robin); contents unchanged."""
    return df.repartition(n)


def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Persists the table and forces its evaluation; release it with ``unpersist()``."""
    df.persist(level)
    df.count()
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Intermediate tables, checkpoints and stream state go under it, never under a
    machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tallyrank/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    system, target = _file_system(spark, path)
    return system.exists(target)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller itself wrote in this run."""
    system, target = _file_system(spark, path)
    system.delete(target, True)


def refuse_used_output(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Raises when a stream would start anew over the results of an earlier one.

    Its input would be counted a second time on top of them.
    """
    if path_exists(spark, out) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{out} has results already, but {checkpoint} holds no progress; use a new output folder")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a Parquet table and returns a fresh read of it, cutting the lineage.

    Fails when ``path`` already exists: a caller's data is never replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def collect_result(df: DataFrame, max_rows: int = 100_000) -> pd.DataFrame:
    """Hands a small final table to the caller as pandas, in its order.

    Raises instead of silently truncating when the table has more than
    ``max_rows`` rows: only a report-sized result belongs on the driver.
    """
    pdf = df.limit(max_rows + 1).toPandas()
    if len(pdf) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; write it as a table instead")
    return pdf


def child_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers ``n`` of all entries ``<prefix><n>`` directly in a folder; none when it is missing."""
    system, target = _file_system(spark, path)
    if not system.exists(target):
        return []
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(system.listStatus(target))
    # Joined in the JVM, as reading the names one by one takes two calls each.
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(entries).mkString("\n")
    return sorted(map(int, re.findall(rf"/{re.escape(prefix)}([0-9]+)$", paths, re.M)))


def create_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty file; fails when it exists."""
    system, target = _file_system(spark, path)
    system.create(target, False).close()
