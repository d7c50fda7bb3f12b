"""Missing-value tokens.

Tabular readers such as pandas treat a fixed list of strings as missing by
default. The trimmed profile follows that convention, so the same strings become
SQL nulls here. Matching is exact: case-sensitive and untrimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strings the pandas CSV reader reads as missing by default.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_token(c: Column, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """True when the value equals a token, false for other values, null for null."""
    return c.isin(*tokens)


def null_if_token(c: Column, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """The value, or null when it equals one of the tokens."""
    return F.when(~is_token(c, tokens), c)
