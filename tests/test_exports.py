"""Export-file reading on small files written by the tests.

The file contents are made up for the tests: dirty records, reordered headers,
cut-off last lines and files large enough to span several splits.
"""

from __future__ import annotations

import io
import os

import pytest
from pyspark.sql import functions as F
from tallyrank.sources.exports import (
    bind_columns,
    bound_names,
    field_count,
    first_lines,
    first_lines_of_text,
    header_columns,
    line_index,
    numbered_lines,
    read_columns,
    read_first_line,
    require_same_names,
)

DIRTY = "\n".join(
    [
        '"id";"residence_uf";"vacina_nome";"note"',
        '"1";"sp";"ALFA";"x"',
        '"2";"";"ALFA";"x"',
        "3;;ALFA;x",
        '"4";"RJ";"NA";"x"',
        '"5";"RJ";"A;B";"x"',
        '"6";"RJ";"say ""hi"" ok";"x"',
        '"7";"MG"',
        '"8";"MG";"BETA"',
        '"9";"MG";"BETA";"x";"extra"',
        '"10";" ";"ALFA";"x"',
        '"11";"BA";"COVID-19 AL',
    ]
)


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def dirty(scratch):
    write(scratch, "a.csv", DIRTY)
    return scratch


def test_field_count(spark):
    lines = ['a;b;c', '"a;b";c', '"say ""x"" y";z', '"open;quote', '', 'a;;', '"a";"b";"c"']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(field_count(F.col("line"))).collect()] == [3, 2, 2, 1, 1, 3, 3]


def test_header_with_other_names_fails_the_scan(spark, scratch):
    write(scratch, "p1.csv", "u;v\n1;2")
    write(scratch, "p2.csv", "u;x\n3;4")
    headers = header_columns(first_lines(spark, scratch))
    with pytest.raises(ValueError, match="header names differ"):
        require_same_names(headers)
    with pytest.raises(ValueError):
        read_columns(spark, scratch, headers, ["u"])


def test_keyword_binding(spark, scratch):
    write(scratch, "a.csv", "id;Residence_UF;clinic_uf;x.vacina_nome_full\n1;2;3;4")
    headers = header_columns(first_lines(spark, scratch))
    got = {r.role: (r.column_name, r.position) for r in bind_columns(headers, {"state": ("UF",), "clinic": ("clinic", "uf"), "label": ("vacina_nome",)}).collect()}
    assert got == {"state": ("Residence_UF", 1), "clinic": ("clinic_uf", 2), "label": ("x.vacina_nome_full", 3)}
    with pytest.raises(ValueError, match="no header column"):
        bound_names(headers, {"missing": ("zzz",)})


def test_line_numbers_exact_across_splits(spark, scratch):
    # Files large enough to be cut into several splits, plus small ones packed together.
    n = 4000
    write(scratch, "big.csv", "\n".join(["id;text"] + [f"{i};{'x' * (i % 50)}" for i in range(1, n + 1)]))
    for k in range(3):
        write(scratch, f"small{k}.csv", "\n".join(["id;text"] + [f"{i};s" for i in range(1, 6)]))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    # Small Arrow batches, so a split's lines also continue across batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        index = line_index(spark, scratch)
        assert index.where(F.col("file_path").endswith("big.csv")).count() > 3
        lines = numbered_lines(spark, scratch, index)
        bad = lines.where(
            (F.col("line_no") > 0) & (F.split(F.col("line"), ";")[0].cast("bigint") != F.col("line_no"))
        ).count()
        assert bad == 0
        assert lines.where(F.col("line_no") == 0).count() == 4
        assert lines.count() == n + 1 + 3 * 6
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)


class Counted(io.BytesIO):
    """A file that counts the bytes fetched from it."""

    fetched = 0

    def read(self, size=-1):
        part = super().read(size)
        self.fetched += len(part)
        return part


def test_header_read_fetches_few_bytes():
    body = b"1;2\n" * 1_000_000
    for header in (b"a;b", b"x" * 4095, b"x" * 4096, b"x" * 9000, b""):
        for end in (b"\n", b"\r\n", b"\r"):
            file = Counted(header + end + body)
            assert read_first_line(file) == header
            assert file.fetched <= len(header) + 4097
    assert read_first_line(io.BytesIO(b"\xef\xbb\xbfa;b")) == b"a;b"
    assert read_first_line(io.BytesIO(b"")) is None


def test_headers_of_huge_files_come_at_once(spark, scratch):
    # Two terabytes of nothing behind the headers: reading the bodies would take hours.
    for k in range(4):
        with open(write(scratch, f"part={k}/big é;{k}.csv", '"id";"ä uf"\n1;2\n'), "r+b") as f:
            f.truncate(1 << 39)
    got = sorted((r.part, r.header_line) for r in first_lines(spark, scratch).collect())
    assert got == [(k, '"id";"ä uf"') for k in range(4)]


def test_header_reads_agree(spark, dirty):
    write(dirty, "b.csv", "\ufeffu;v\r\n1;2")
    write(dirty, "empty.csv", "")
    write(dirty, "sub=1%2F2/c.csv", "\nu;v")
    for path in (dirty, [f"{dirty}/a.csv", f"{dirty}/b.csv"]):
        first, text = first_lines(spark, path), first_lines_of_text(spark, path)
        assert first.columns == text.columns
        assert sorted(map(tuple, first.collect())) == sorted(map(tuple, text.collect()))
