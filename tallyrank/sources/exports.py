"""Reading ``;``-separated export files.

An export is a set of UTF-8 text files, one record per line, each starting with
a header line. Files may list the same columns in different orders, may end in a
record cut short (fetched as a byte range), and may hold records with too few or
too many fields. The dialect: ``;`` separator, ``"`` quote, ``""`` inside quotes
is one quote, a separator inside quotes stays in the value, an empty field
(quoted or bare) is null.

Two ways in:

* :func:`read_columns` is the fast path for jobs that need a few named columns.
  One scan with Spark's CSV reader takes fields by position, and each value is
  picked from the position its name has in its own file's header, so files that
  order their columns differently read correctly; the scan converts only the
  positions the requested columns occupy.
* :func:`numbered_lines` gives every line with its exact 0-based line number in
  its file, for validation jobs that report or key by line. Line numbers come
  from a small per-split index (lines per file split, counted in the JVM and
  checkpointed) plus each line's position inside its split; no line passes
  through the driver and no file is ever gathered into one task.

Headers come from :func:`first_lines`, which fetches only the first bytes of each file.
Line numbers need :func:`line_index`, one row per file split with its line
count, built only by the jobs that report or key by line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrank.operators.clean import col
from tallyrank.operators.layout import MAX_BROADCAST_ROWS, broadcast_if_small, shared_dir

# Spark CSV options of the export dialect.
CSV_DIALECT: dict[str, str] = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "false",
    "encoding": "UTF-8",
}

# Keyword roles the ranking jobs bind: the state code and the vaccine label.
DEFAULT_ROLES: dict[str, tuple[str, ...]] = {"state": ("uf",), "label": ("vacina_nome",)}

# Bytes fetched at a time until a file's first line ends.
HEADER_CHUNK = 4096
LINE_END = re.compile(rb"[\r\n]")

FILE = "file_path"
SPLIT_KEYS = [FILE, "block_start", "block_length"]


def field_count(line: Column, sep: str = ";") -> Column:
    """Quote-aware number of fields in a line: separators inside quotes do not
    split, and an unclosed quote runs to the end of the line."""
    unquoted = F.regexp_replace(line, r'"[^"]*("|$)', "")
    return (F.regexp_count(unquoted, F.lit(sep)) + F.lit(1)).cast("int")


def split_rows(spark: SparkSession, path: str | Sequence[str], line_end: str | None = None) -> DataFrame:
    """Every line with its file, split coordinates and any partition columns."""
    paths = [path] if isinstance(path, str) else list(path)
    text = spark.read.text(paths, lineSep=line_end)
    extra = [c for c in text.columns if c != "value"]
    return text.select(
        F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_block_length").alias("block_length"),
        *[col(c) for c in extra],
        F.col("value").alias("line"),
    )


def split_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line with its split coordinates and ``pos``, its 0-based position
    inside the split.

    A split is read by one task, in order, so counting consecutive rows per split
    inside the task is exact whatever other splits share the task. Spark's text
    reader exposes no line position, so this one step runs as an Arrow-batched
    pandas function (vectorised with numpy); the counter is defined here so that
    it travels with the task and workers need nothing installed besides pandas.
    """
    rows = split_rows(spark, path)
    schema = T.StructType(rows.schema.fields + [T.StructField("pos", T.LongType(), False)])

    def position_in_split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key: tuple | None = None
        carried = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                yield pdf.assign(pos=pd.Series(dtype="int64"))
                continue
            files = pdf["file_path"].to_numpy()
            starts = pdf["block_start"].to_numpy()
            # A split's rows are contiguous: a new run starts wherever the split changes.
            change = np.ones(n, dtype=bool)
            change[1:] = (files[1:] != files[:-1]) | (starts[1:] != starts[:-1])
            run_starts = np.flatnonzero(change)
            run = np.cumsum(change) - 1
            pos = np.arange(n, dtype=np.int64) - run_starts[run]
            first_len = run_starts[1] if len(run_starts) > 1 else n
            if last_key == (files[0], starts[0]):
                pos[:first_len] += carried
            last_key = (files[-1], starts[-1])
            carried = int(pos[-1]) + 1
            yield pdf.assign(pos=pos)

    return rows.mapInPandas(position_in_split, schema)


def line_index(spark: SparkSession, path: str | Sequence[str], checkpoint: bool = True) -> DataFrame:
    """One row per file split: its line count, the file's lines before it, and
    its first line (the header for the split at byte 0).

    Counting lines per split needs no line positions, so this runs in the JVM as
    a hash aggregate with a map-side combine; the first line is the row with the
    smallest ``monotonically_increasing_id`` of the split, compared within the
    task that reads it. The index has as many rows as the scan has splits, a
    number the driver already holds to plan the scan, so it is normally
    broadcast. It is checkpointed to the shared checkpoint folder so later reads
    reuse it.
    """
    rows = split_rows(spark, path).withColumn("_id", F.monotonically_increasing_id())
    extra = [c for c in rows.columns if c not in (*SPLIT_KEYS, "line", "_id")]
    per_split = rows.groupBy(*SPLIT_KEYS, *[col(c) for c in extra]).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("line", "_id").alias("header_line"),
    )
    before = Window.partitionBy(FILE).orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    index = per_split.withColumn("line_offset", F.coalesce(F.sum("n_lines").over(before), F.lit(0)).cast("bigint"))
    if checkpoint:
        shared_dir(spark)
        return index.checkpoint(eager=True)
    return index


def read_first_line(stream: BinaryIO, chunk: int = HEADER_CHUNK) -> bytes | None:
    """A file's first line without its end, read in pieces of ``chunk`` bytes; None for an empty file.

    Lines end as they do for Spark's text reader: at a line feed, a carriage return or both. A
    byte order mark is no part of the line.
    """
    line = b""
    while part := stream.read(chunk):
        end = LINE_END.search(part)
        line += part[: end.start()] if end else part
        if end:
            break
    else:
        if not line:
            return None
    return line.removeprefix(b"\xef\xbb\xbf")


def first_lines(spark: SparkSession, path: str | Sequence[str], checkpoint: bool = True) -> DataFrame:
    """One row per file with its header line and any partition columns; empty files have none.

    Spark lists the files, and each task opens its share of them and fetches bytes up to the first
    line break, so the cost depends on the number of files and not on their size. Files are opened
    with pyarrow, which reads local paths, HDFS and the usual object stores. Where it can't open the
    location, Spark reads the text instead (see :func:`first_lines_of_text`).
    """
    paths = [path] if isinstance(path, str) else list(path)
    listed = spark.read.format("binaryFile").load(paths)
    extra = [c for c in listed.columns if c not in ("path", "modificationTime", "length", "content")]
    files = listed.where(F.col("length") > 0).select(F.col("_metadata.file_path").alias(FILE), *[col(c) for c in extra])
    some = files.first()
    if some is not None and not _opens(some[0]):
        return first_lines_of_text(spark, path, checkpoint)
    return _read_headers(files, checkpoint)


def first_lines_of_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """As :func:`first_lines`, for files known by the addresses that Spark gives them, so that none is listed again."""
    if uris and not _opens(uris[0]):
        return first_lines_of_text(spark, [unquote(uri) for uri in uris])
    return _read_headers(spark.createDataFrame([(uri,) for uri in uris], T.StructType([T.StructField(FILE, T.StringType())])))


def _read_headers(files: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``files`` with each file's ``header_line``."""

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for uri in batch.column(0).to_pylist():
                with open_file(uri) as stream:
                    lines.append((read_first_line(stream) or b"").decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lines, pa.string())], [*batch.schema.names, "header_line"])

    found = files.repartition(_reading_tasks(files.sparkSession, files)).mapInArrow(headers, T.StructType([*files.schema, T.StructField("header_line", T.StringType())]))
    if checkpoint:
        shared_dir(files.sparkSession)
        return found.checkpoint(eager=True)
    return found


def _reading_tasks(spark: SparkSession, files: DataFrame, files_per_task: int = 256) -> int:
    """Tasks for opening files: one for every 256, and no more than the cluster runs at once if there are fewer."""
    n = files.count()
    return max(1, min(n, max(spark.sparkContext.defaultParallelism, n // files_per_task)))


def open_file(uri: str, seek: bool = False) -> pa.NativeFile:
    """Opens a file by the address that Spark gives it; pyarrow wants other characters than ASCII escaped too."""
    store, name = FileSystem.from_uri(quote(uri, safe=punctuation))
    return store.open_input_file(name) if seek else store.open_input_stream(name, buffer_size=0)


def _opens(uri: str) -> bool:
    """Whether pyarrow can open the file."""
    try:
        with open_file(uri):
            return True
    except (pa.ArrowException, OSError, ValueError):
        return False


def first_lines_of_text(spark: SparkSession, path: str | Sequence[str], checkpoint: bool = True) -> DataFrame:
    """As :func:`first_lines`, from a read of all text.

    Only rows of each file's first split are kept, and the header is the row
    with the smallest ``monotonically_increasing_id`` there: a split is read by
    one task in order, and the ids are only compared within that task. Runs in
    the JVM with a map-side combine (one row per file and task is shuffled).
    """
    rows = split_rows(spark, path).withColumn("_id", F.monotonically_increasing_id())
    extra = [c for c in rows.columns if c not in (*SPLIT_KEYS, "line", "_id")]
    files = (
        rows.where(F.col("block_start") == 0)
        .groupBy(FILE, *[col(c) for c in extra])
        .agg(F.min_by("line", "_id").alias("header_line"))
    )
    if checkpoint:
        shared_dir(spark)
        return files.checkpoint(eager=True)
    return files


def header_columns(files: DataFrame) -> DataFrame:
    """``(file_path, position, column_name, ...)``: each file's header fields,
    surrounding quotes removed, case and inner characters kept.

    ``files`` has one row per file with its ``header_line``, as
    :func:`first_lines` or :func:`files_of` give.
    """
    width = files.agg(F.max(field_count(F.col("header_line")))).first()[0] or 0
    extra = [c for c in files.columns if c not in (FILE, "header_line")]
    if width == 0:
        return files.select(
            FILE, *[col(c) for c in extra], F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("column_name")
        ).limit(0)
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = files.withColumn("_h", F.from_csv(F.col("header_line"), schema, CSV_DIALECT)).withColumn(
        "_n", field_count(F.col("header_line"))
    )
    names = F.array(*[F.col("_h")[f"c{i}"] for i in range(width)])
    return (
        parsed.select(FILE, *[col(c) for c in extra], "_n", F.posexplode(names).alias("position", "column_name"))
        .where(F.col("position") < F.col("_n"))
        .select(FILE, *[col(c) for c in extra], F.col("position").cast("int"), "column_name")
    )


def _name_lists(headers: DataFrame) -> DataFrame:
    extra = [c for c in headers.columns if c not in (FILE, "position", "column_name")]
    return headers.groupBy(FILE, *[col(c) for c in extra]).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "column_name"))), lambda s: s["column_name"]
        ).alias("names")
    )


def header_check(headers: DataFrame, file_order: str = FILE) -> DataFrame:
    """Per file: header width, and whether its names (as a set, and in order)
    equal those of the first file under ``file_order``."""
    lists = _name_lists(headers)
    reference = lists.orderBy(col(file_order)).limit(1).select("names").scalar()
    same_names = F.sort_array(F.array_distinct(F.col("names"))) == F.sort_array(F.array_distinct(reference))
    extra = [c for c in lists.columns if c not in (FILE, "names")]
    return lists.select(
        FILE,
        *[col(c) for c in extra],
        F.size("names").cast("int").alias("n_columns"),
        same_names.alias("same_names"),
        (F.col("names") == reference).alias("same_order"),
    )


@dataclass(frozen=True)
class Layout:
    """One header layout of an export: its column names in order, how many files
    use it, and the smallest ``file_order`` value and file among them."""

    names: tuple[str, ...]
    n_files: int
    first_key: object
    first_file: str


def layouts(headers: DataFrame, file_order: str = FILE) -> list[Layout]:
    """The distinct header layouts, reference layout (that of the first file
    under ``file_order``) first. One small job; no file list reaches the driver."""
    rows = (
        _name_lists(headers)
        .groupBy("names")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min(F.struct(col(file_order), F.col(FILE))).alias("first"),
        )
        .collect()
    )
    found = [Layout(tuple(r["names"]), r["n_files"], r["first"][0], r["first"][1]) for r in rows]
    return sorted(found, key=lambda lay: (lay.first_key is None, lay.first_key))


def require_same_names(headers: DataFrame, file_order: str = FILE) -> list[str]:
    """The reference header names; raises when any file's names differ from them.

    A file whose header has other names cannot be aligned by name, so reading it
    would silently put values under the wrong columns.
    """
    found = _checked_layouts(headers, file_order)
    return list(found[0].names) if found else []


def _checked_layouts(headers: DataFrame, file_order: str = FILE) -> list[Layout]:
    return check_layouts(layouts(headers, file_order))


def check_layouts(found: list[Layout]) -> list[Layout]:
    """``found`` unchanged; raises when a layout's names differ from the first's."""
    if found:
        reference = set(found[0].names)
        bad = [(lay.first_file, lay.n_files) for lay in found[1:] if set(lay.names) != reference]
        if bad:
            raise ValueError(
                "export files whose header names differ from the first file's "
                f"(one file and the count per layout): {bad[:20]}"
            )
    return found


def bind_columns(
    headers: DataFrame, roles: Mapping[str, Sequence[str]] = DEFAULT_ROLES
) -> DataFrame:
    """Per file and role, the first header column (by position) whose lower-cased
    name contains every lower-cased keyword of the role; nulls when none does."""
    extra = [c for c in headers.columns if c not in (FILE, "position", "column_name")]
    name = F.lower(F.col("column_name"))
    found = []
    for role, words in roles.items():
        hit = reduce(lambda a, b: a & b, [name.contains(w.lower()) for w in words])
        found.append(F.min(F.when(hit, F.struct("position", "column_name"))).alias(role))
    per_file = headers.groupBy(FILE, *[col(c) for c in extra]).agg(*found)
    rows = [
        F.struct(
            F.lit(role).alias("role"),
            F.col(role)["column_name"].alias("column_name"),
            F.col(role)["position"].cast("int").alias("position"),
        )
        for role in roles
    ]
    return per_file.select(FILE, *[col(c) for c in extra], F.explode(F.array(*rows)).alias("_b")).select(
        FILE, *[col(c) for c in extra], "_b.role", "_b.column_name", "_b.position"
    )


def bind_by_keywords(
    names: Sequence[str], roles: Mapping[str, Sequence[str]] = DEFAULT_ROLES, fallback_first: Sequence[str] = ()
) -> dict[str, str]:
    """Role to the first name (in order) whose lower-case form contains every
    lower-cased keyword of the role. Without a match, a role in ``fallback_first``
    takes the first name, and any other raises."""
    bound: dict[str, str] = {}
    for role, words in roles.items():
        match = next((n for n in names if all(w.lower() in n.lower() for w in words)), None)
        if match is None and role in fallback_first and names:
            match = names[0]
        if match is None:
            raise ValueError(f"no header column matches the keywords of role {role!r}: {list(names)}")
        bound[role] = match
    return bound


def select_by_keywords(df: DataFrame, roles: Mapping[str, Sequence[str]] = DEFAULT_ROLES, fallback_first: Sequence[str] = ()) -> DataFrame:
    """The columns that :func:`bind_by_keywords` finds among those of any table, under their role names."""
    return df.select(*[col(name).alias(role) for role, name in bind_by_keywords(df.columns, roles, fallback_first).items()])


def bound_names(
    headers: DataFrame, roles: Mapping[str, Sequence[str]] = DEFAULT_ROLES, file_order: str = FILE
) -> dict[str, str]:
    """Role to column name, bound by keyword in the first file's header; raises
    when a role has no matching column."""
    found = layouts(headers, file_order)
    return bind_by_keywords(found[0].names if found else (), roles)


def positions_of(headers: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Per file and role, the position of the role's column looked up by name in
    that file's header; the same shape as :func:`bind_columns`."""
    extra = [c for c in headers.columns if c not in (FILE, "position", "column_name")]
    per_file = headers.groupBy(FILE, *[col(c) for c in extra]).agg(
        *[F.min(F.when(F.col("column_name") == F.lit(n), F.col("position"))).alias(r) for r, n in names.items()]
    )
    rows = [
        F.struct(F.lit(r).alias("role"), F.lit(n).alias("column_name"), F.col(r).cast("int").alias("position"))
        for r, n in names.items()
    ]
    return per_file.select(FILE, *[col(c) for c in extra], F.explode(F.array(*rows)).alias("_b")).select(
        FILE, *[col(c) for c in extra], "_b.role", "_b.column_name", "_b.position"
    )


def _positions(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per file, the position of each named column (``_p0``, ``_p1``, ...)."""
    return headers.groupBy(FILE).agg(
        *[F.min(F.when(F.col("column_name") == F.lit(c), F.col("position"))).alias(f"_p{i}") for i, c in enumerate(columns)]
    )


def _used_positions(found: Sequence[Layout], columns: Sequence[str]) -> list[int]:
    """Every position any of the named columns occupies in any layout."""
    return sorted({lay.names.index(c) for lay in found for c in columns if c in lay.names})


def _file_positions(headers: DataFrame, found: Sequence[Layout], columns: Sequence[str]) -> DataFrame:
    """The per-file position table, marked for broadcast when the layouts count
    at most ``MAX_BROADCAST_ROWS`` files (it has one row per file)."""
    positions = _positions(headers, columns)
    n_files = sum(lay.n_files for lay in found)
    return F.broadcast(positions) if n_files <= MAX_BROADCAST_ROWS else positions


def _pick(fields: Sequence[Column], slots: Sequence[int], pos: Column) -> Column:
    """The field at position ``pos`` out of the fields kept for ``slots``."""
    if not slots:
        return F.lit(None).cast("string")
    return F.when(
        pos.isNotNull(),
        F.element_at(F.array(*fields), F.array_position(F.array(*[F.lit(p) for p in slots]), pos).cast("int")),
    )


def read_columns(
    spark: SparkSession,
    path: str | Sequence[str],
    headers: DataFrame,
    columns: Sequence[str],
    file_order: str = FILE,
    found: list[Layout] | None = None,
) -> DataFrame:
    """The named columns of every data record, bound by each file's own header.

    One scan of all files with Spark's CSV reader: the first file's header is the
    schema, taken by position, and Spark skips each file's header line. Each
    file's positions of the named columns come from a table with one row per
    file, joined after a size check, and every value is taken from its file's own
    position, so files listing their columns in another order read correctly. The
    scan converts only the fields at positions the named columns occupy (exactly
    those columns when all files share one layout). No file list passes through
    the driver. Raises when a file's header names differ from the first file's,
    and fails the job for a file missing from ``headers``.
    """
    found = check_layouts(layouts(headers, file_order) if found is None else found)
    if not found:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    reference = found[0].names
    used = _used_positions(found, columns)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in reference])
    paths = [path] if isinstance(path, str) else list(path)
    rows = (
        spark.read.schema(schema)
        .options(**CSV_DIALECT)
        .option("header", "true")
        .option("enforceSchema", "true")
        .csv(paths)
        .select(*[col(reference[p]).alias(f"_c{p}") for p in used], F.col("_metadata.file_path").alias(FILE))
    )
    joined = rows.join(_file_positions(headers, found, columns), FILE, "left")
    fields = [F.col(f"_c{p}") for p in used]
    known = F.col("_p0").isNotNull() if columns else F.lit(True)
    values = [
        F.when(known, _pick(fields, used, F.col(f"_p{i}")))
        .otherwise(F.raise_error(F.lit("an export file has no parsed header; files changed while reading")))
        .alias(c)
        for i, c in enumerate(columns)
    ]
    return joined.select(*values)


def numbered_lines(spark: SparkSession, path: str | Sequence[str], index: DataFrame) -> DataFrame:
    """Every line with its exact 0-based ``line_no`` in its file (0 is the header).

    Joins each line's split with the split index (broadcast when, as usual, it
    has at most a million splits). If the split layout
    of this read differs from the index's (the cluster re-planned splits in
    between), the job fails instead of numbering lines wrongly.
    """
    lines = split_lines(spark, path)
    offsets = index.select(*SPLIT_KEYS, "line_offset")
    joined = lines.join(broadcast_if_small(offsets), SPLIT_KEYS, "left")
    line_no = F.when(
        F.col("line_offset").isNull(), F.raise_error(F.lit("file splits changed since the line index was built"))
    ).otherwise(F.col("line_offset") + F.col("pos"))
    extra = [c for c in lines.columns if c not in (*SPLIT_KEYS, "line", "pos")]
    return joined.select(FILE, *[col(c) for c in extra], line_no.cast("bigint").alias("line_no"), "line")


def fields_by_name(lines: DataFrame, headers: DataFrame, columns: Sequence[str], found: Sequence[Layout]) -> DataFrame:
    """Replaces ``line``, the text of one record, with ``n_fields`` and the named columns.

    Each value is the field under that name in the header of the record's own file. Missing
    trailing fields are null, extra fields are ignored, and a last record cut inside quotes keeps
    its partial value. The table of each file's column positions is broadcast after a size check.
    """
    width = max((len(lay.names) for lay in found), default=1)
    used = _used_positions(found, columns)
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = lines.join(_file_positions(headers, found, columns), FILE, "left").withColumn(
        "_f", F.from_csv(F.col("line"), schema, CSV_DIALECT)
    )
    fields = [F.col("_f")[f"c{p}"] for p in used]
    return parsed.select(
        *[col(c) for c in lines.columns if c != "line"],
        field_count(F.col("line")).alias("n_fields"),
        *[_pick(fields, used, F.col(f"_p{i}")).alias(c) for i, c in enumerate(columns)],
    )


def aligned_records(
    spark: SparkSession,
    path: str | Sequence[str],
    index: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    found: list[Layout] | None = None,
) -> DataFrame:
    """Every data line (line_no > 0) with ``n_fields`` and the named columns, aligned
    by name (see :func:`fields_by_name`)."""
    found = layouts(headers) if found is None else found
    lines = numbered_lines(spark, path, index).where(F.col("line_no") > 0)
    return fields_by_name(lines, headers, columns, found)


def drop_truncated_records(records: DataFrame, bindings: DataFrame, roles: Sequence[str] = ("state", "label")) -> DataFrame:
    """Keeps records with enough fields to hold every bound column of their file:
    ``n_fields >= 1 +`` the largest bound position. Other short or long records stay."""
    need = (
        bindings.where(F.col("role").isin(*roles))
        .groupBy(FILE)
        .agg((F.max("position") + 1).alias("_need"))
    )
    return records.join(broadcast_if_small(need), FILE, "inner").where(F.col("n_fields") >= F.col("_need")).drop("_need")


def record_width_report(spark: SparkSession, path: str | Sequence[str], headers: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per file: header width and counts of records, short, long and unusable lines.

    Unusable lines are those :func:`drop_truncated_records` skips. Lines are first
    counted per file and number of fields, so only these counts are shuffled. The
    header line is in none of the last three counts, as it is as wide as itself.
    """
    widths = headers.groupBy(FILE).agg(F.count(F.lit(1)).cast("int").alias("n_columns"))
    need = bindings.groupBy(FILE).agg((F.max("position") + 1).alias("_need"))
    extra = [c for c in headers.columns if c not in (FILE, "position", "column_name")]
    files = headers.select(FILE, *[col(c) for c in extra]).distinct().join(widths, FILE).join(need, FILE)
    lines = split_rows(spark, path).select(FILE, field_count(F.col("line")).alias("n_fields"))
    tagged = files.join(lines.groupBy(FILE, "n_fields").agg(F.count(F.lit(1)).alias("_n")), FILE)
    lines_where = lambda test: F.sum(F.when(test, F.col("_n")).otherwise(0)).cast("bigint")
    return tagged.groupBy(FILE, *[col(c) for c in extra], "n_columns").agg(
        (F.sum("_n") - 1).cast("bigint").alias("n_records"),
        lines_where(F.col("n_fields") < F.col("n_columns")).alias("n_short"),
        lines_where(F.col("n_fields") > F.col("n_columns")).alias("n_long"),
        lines_where(F.col("n_fields") < F.col("_need")).alias("n_unusable"),
    )
