"""Helpers that compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("dose_records", "run_timings", "dose_csv_lines")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    """Runs ``sql`` in DuckDB with each table registered as a view under its name."""
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = Path(tables_dir) / f"{t}.parquet"
            if path.exists():
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return (1, v.date().isoformat())
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return (1, v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, name: str = "") -> None:
    """Same column names and the same multiset of rows (floats to 9 decimals)."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (name, list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = rows_of(spark_pdf), rows_of(duck_pdf)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{name}: {len(a)} vs {len(b)} rows; spark only {only_a}; duckdb only {only_b}")
