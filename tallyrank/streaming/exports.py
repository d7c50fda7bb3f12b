"""Ingesting export files as they land in a folder.

The folder is read as a file stream with a fixed string schema: the header names
of the export layout, positional. Every file skips its own header line. Files
whose header lists the columns in another order are realigned per micro-batch:
the header lines of the batch's files are read and parsed, and each bound column
is taken from the position its name has in that file's header.

Each micro-batch turns its records into (state, vaccine) counts and writes them
to ``<out>/batch_id=<n>``, replacing that folder if the batch re-runs; the file
source's log in the checkpoint folder guarantees every file belongs to exactly
one committed batch. The current ranking sums the per-batch counts, so a stop
and restart neither loses nor recounts a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyrank.operators.clean import STATE, VACCINE
from tallyrank.operators.layout import broadcast_if_small, refuse_used_output
from tallyrank.plans.rankings import TOP_N, ranked_top, vaccine_counts
from tallyrank.sources.exports import CSV_DIALECT, FILE, first_lines_of_files, header_columns, layouts
from tallyrank.streaming.counts import MAX_FILE_AGE

BATCH = "batch_id"


def read_export_stream(
    spark: SparkSession, folder: str, layout: Sequence[str], files_per_batch: int | None = None
) -> DataFrame:
    """The folder as a stream of export records with a fixed string schema
    (``layout``, positional), each row tagged with its file."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in layout])
    reader = (
        spark.readStream.schema(schema)
        .options(**CSV_DIALECT)
        .option("header", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder).select("*", F.col("_metadata.file_path").alias(FILE))


def realign(batch: DataFrame, layout: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The named columns of a batch read positionally with ``layout``, each taken
    from the position its name has in the row's own file header.

    Raises when a file's header has other names than ``layout``.
    """
    files = [r[0] for r in batch.select(FILE).distinct().collect()]
    if not files:
        return batch.select(*[F.lit(None).cast("string").alias(c) for c in columns]).limit(0)
    headers = header_columns(first_lines_of_files(batch.sparkSession, files))
    other = [found.first_file for found in layouts(headers) if set(found.names) != set(layout)]
    if other:
        raise ValueError(f"export files whose header names differ from the stream's layout: {other[:20]}")
    positions = headers.groupBy(FILE).agg(
        *[F.min(F.when(F.col("column_name") == F.lit(c), F.col("position"))).alias(f"_p{i}") for i, c in enumerate(columns)]
    )
    fields = F.array(*[F.col(f"`{n}`") for n in layout])
    joined = batch.join(broadcast_if_small(positions), FILE, "left")
    return joined.select(*[F.try_element_at(fields, F.col(f"_p{i}") + 1).alias(c) for i, c in enumerate(columns)])


def run_export_counts(
    stream: DataFrame,
    layout: Sequence[str],
    state_col: str,
    label_col: str,
    out: str,
    checkpoint: str,
    profile: str = "regex",
) -> StreamingQuery:
    """Processes every file available now into per-batch pair counts under ``out``."""

    refuse_used_output(stream.sparkSession, out, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = realign(batch, layout, [state_col, label_col])
        counts = vaccine_counts(rows, profile, state_col, label_col)
        counts.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ranked_from_batches(spark: SparkSession, out: str, n: int = TOP_N) -> DataFrame:
    """The current flagship ranking: per-batch counts summed, then ranked."""
    counts = spark.read.parquet(out).groupBy(STATE, VACCINE).agg(F.sum("count").cast("bigint").alias("count"))
    return ranked_top(counts, n)
