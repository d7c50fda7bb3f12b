"""Printable forms of measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_measure(c: Column, fmt: str = "%.1f", decimals: int | None = 1) -> Column:
    """A measure as text with a ``printf``-style format, after rounding half away
    from zero to ``decimals`` places (no rounding when ``decimals`` is None)."""
    value = c if decimals is None else F.round(c, decimals)
    return F.format_string(fmt, value)


def percent_label(c: Column, decimals: int = 1) -> Column:
    """A share as text such as ``56.3%``: rounded half away from zero, fixed decimals."""
    return F.format_string(f"%.{decimals}f%%", F.round(c, decimals))


def stage_total(cols: Sequence[Column]) -> Column:
    """Sum of stage seconds where an unrecorded (null) stage counts as zero."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0.0))
    return total
