"""Records with line breaks inside quoted values, against Python's csv module. All files are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from tallyrank.sources.multiline import read_multiline, rest_of_record

VALUES = ["", "a", "x;y", 'say "hi"', "two\nlines", "\n", "\r\n", "a\rb", " edge ", "é\t ", '"', '""\n"', "\n\n\n", ";\n;", "long " * 9 + "\n"]


def text_of(seed: int, records: int, end: str = "\n") -> str:
    rng = random.Random(seed)
    out = io.StringIO()
    writer = csv.writer(out, delimiter=";", lineterminator=end, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(["id", "u", "v"])
    for i in range(records):
        writer.writerow([i, rng.choice(VALUES), rng.choice(VALUES)])
    return out.getvalue()


def plain(text: str) -> list[tuple]:
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    return [tuple((v or None for v in [*row, "", ""][:3])) for row in rows[1:] if row]


@pytest.fixture()
def split_bytes(spark):
    """Sets the size of file splits for one test."""
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda n: spark.conf.set("spark.sql.files.maxPartitionBytes", str(n))
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("size", [1, 40, 1 << 20])
def test_files_cut_anywhere_equal_the_csv_module(spark, scratch, split_bytes, size):
    # With splits of one byte, the file is cut at every byte.
    os.makedirs(scratch)
    texts = [text_of(1, 8) + '99;"cut\nshort']
    if size > 1:
        texts += [text_of(2, 60, "\r\n"), text_of(3, 60)]
    for k, text in enumerate(texts):
        with open(f"{scratch}/{k}.csv", "w", newline="") as f:
            f.write(text)
    split_bytes(size)
    got = sorted(map(tuple, read_multiline(spark, scratch).collect()), key=str)
    assert got == sorted((row for text in texts for row in plain(text)), key=str)


def test_rest_of_a_record_is_found_from_any_byte():
    text = 'a;"b\nc""\nd";"e\n";f\ng;h\n'
    starts = [i + 1 for i, c in enumerate(text) if c == "\n"]
    for end in range(text.index('"'), text.index("f")):
        after = next(s for s in starts if s > end)
        inside = text[:after].count('"') % 2
        if inside:
            assert rest_of_record(io.BytesIO(text.encode()), end) == text[after : text.index("\ng;h")]
    assert rest_of_record(io.BytesIO(b'a;"b'), 4) is None


def test_columns_follow_each_header(spark, scratch):
    os.makedirs(scratch)
    for name, text in {"a.csv": 'u;v\n"1\n2";3\n', "b.csv": 'v;u\n4;"5\n"\n\n6\n'}.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    assert sorted(map(tuple, read_multiline(spark, scratch, ["u"]).collect()), key=str) == [("1\n2",), ("5\n",), (None,)]
