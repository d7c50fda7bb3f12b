"""Export files whose quoted values hold line breaks.

Whether a line break ends a record depends on the number of quotes before it, back to the start of
the file. Spark reads a file in splits, so a first pass counts the quotes of each split, and the sums
tell which splits begin inside a value. With that, each split finds its own records: it skips the end
of a record that an earlier split began, and reads past its own end to finish its last one. No
record is shuffled, and no file passes through one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BufferedReader
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tallyrank.operators.clean import col
from tallyrank.operators.layout import MAX_BROADCAST_ROWS, shared_dir
from tallyrank.sources.exports import FILE, SPLIT_KEYS, check_layouts, fields_by_name, first_lines, header_columns, layouts, open_file, split_rows

READ_AHEAD = 1 << 16
BATCH_ROWS = 10_000


def quote_index(lines: DataFrame) -> DataFrame:
    """One row per file split with ``inside``: whether it begins inside a quoted value."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    splits = lines.groupBy(*SPLIT_KEYS).agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy(FILE).orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1))
    return splits.select(*SPLIT_KEYS, (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))


def rest_of_record(file: BinaryIO, end: int) -> str | None:
    """What follows the lines of a split that ends at byte ``end``, until the open quote is closed and its
    line ends; None at the end of the file. The line that holds byte ``end``, or begins there, is the split's own."""
    file.seek(end)
    while (part := file.readline(READ_AHEAD)) and not part.endswith(b"\n"):
        pass
    parts, inside = [], True
    while inside or not parts[-1].endswith(b"\n"):
        part = file.readline(READ_AHEAD)
        if not part:
            break
        parts.append(part)
        inside ^= part.count(b'"') % 2 == 1
    return b"".join(parts).removesuffix(b"\n").decode("utf-8", "replace") if parts else None


def records_of_split(lines: Iterable[str], inside: bool, rest: Callable[[], str | None]) -> Iterator[str]:
    """The records that begin in a split. ``inside`` tells whether it begins within a quoted value,
    and ``rest`` gives what follows the split if it ends within one."""
    open_lines, skipping = [], inside
    for line in lines:
        inside ^= line.count('"') % 2 == 1
        if not skipping:
            open_lines.append(line)
        if not inside:
            if open_lines:
                yield "\n".join(open_lines)
            open_lines, skipping = [], False
    if open_lines:
        after = rest()
        yield "\n".join(open_lines if after is None else [*open_lines, after])


def records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every record after the header lines as text: its file, any partition columns and ``line``.
    Blank lines between records are left out."""
    shared_dir(spark)
    lines = split_rows(spark, path, line_end="\n")
    index = quote_index(lines).checkpoint()
    if index.count() > MAX_BROADCAST_ROWS:
        raise ValueError("too many file splits to tell where records begin; raise spark.sql.files.maxPartitionBytes")
    kept = [c for c in lines.columns if c not in ("block_start", "block_length", "line")]
    # A broadcast join keeps the lines of a split in order.
    marked = lines.join(F.broadcast(index), SPLIT_KEYS, "left").select("line", "inside", "block_start", "block_length", *[col(c) for c in kept])
    schema = T.StructType([*[marked.schema[c] for c in kept], T.StructField("line", T.StringType())])

    def join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for (inside, start, length, *values), split in groupby(rows, key=lambda row: row[1:]):

            def rest(uri=values[0], end=start + length) -> str | None:
                with BufferedReader(open_file(uri, seek=True), READ_AHEAD) as file:
                    return rest_of_record(file, end)

            for number, text in enumerate(records_of_split((row[0] for row in split), inside, rest)):
                text = text.removesuffix("\r")
                if text and (number or start):
                    found.append((*values, text))
                if len(found) == BATCH_ROWS:
                    yield _batch(found, schema)
                    found = []
        if found:
            yield _batch(found, schema)

    return marked.mapInArrow(join_lines, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(zip(*rows), schema)], schema.names)


def read_multiline(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None, file_order: str = FILE) -> DataFrame:
    """The named columns (default: all) of every record, aligned by the header of its own file.

    A line break inside quotes belongs to the value, and only one outside them ends a record. Values
    come back as they were written; empty fields are null. Header names hold no line breaks. A file
    whose last quote is never closed ends with a record that holds the rest of it.
    """
    headers = header_columns(first_lines(spark, path))
    found = check_layouts(layouts(headers, file_order))
    names = list(columns or (found[0].names if found else ()))
    return fields_by_name(records(spark, path), headers, names, found).select(*[col(c) for c in names])
