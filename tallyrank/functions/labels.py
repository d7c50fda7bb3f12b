"""Column expressions that turn raw state codes and vaccine labels into keys.

Three cleaning profiles exist because the same export has been processed in
three ways historically, and they disagree on edge cases:

* ``regex``: upper-case the code; take group 1 of
  ``^(?:COVID-19\\s+)?([^-]+)`` with ASCII ``\\s``; no trimming; ``''`` when the
  pattern does not match.
* ``regex_trim``: the same pattern with Unicode white space and the separators
  U+001C to U+001F as white space, the result stripped of it; no match gives
  null (the row is dropped).
* ``delimiter``: strip double quotes, drop a case-insensitive ``COVID-19 ``
  prefix, cut at the first ``' - '`` and strip Unicode white space.

Every function returns a ``Column`` built from Spark built-ins, so the work stays
inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that export labels put before the product name.
LABEL_PREFIX = "COVID-19"

# Separator between product name and manufacturer in the delimiter profile.
LABEL_SEPARATOR = " - "

# The Unicode White_Space characters (what Java's (?U)\s matches), as a class
# that both Java regular expressions and RE2 read the same way.
UNICODE_SPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same with the information separators U+001C to U+001F, which the regex_trim
# profile treats as white space too.
WIDE_SPACE = UNICODE_SPACE[:-1] + r"\x{1C}-\x{1F}]"


def label_pattern(prefix: str = LABEL_PREFIX, space: str = r"\s") -> str:
    """The label pattern: an optional prefix plus white space, then the text up to the first hyphen."""
    return "^(?:" + re.escape(prefix) + space + "+)?([^-]+)"


def normalize_code(c: Column) -> Column:
    """Upper-cases a state code without trimming or validating it."""
    return F.upper(c)


def strip_quotes(c: Column) -> Column:
    """Removes every leading and trailing double quote."""
    return F.btrim(c, F.lit('"'))


def strip_whitespace(c: Column, space: str = UNICODE_SPACE) -> Column:
    """Removes leading and trailing white space, Unicode's by default (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"\A" + space + r"+|" + space + r"+\z", "")


def label_regex(c: Column, prefix: str = LABEL_PREFIX) -> Column:
    """Profile ``regex``: group 1 of the label pattern, untrimmed, ``''`` on no match."""
    return F.regexp_extract(c, label_pattern(prefix), 1)


def label_regex_trim(c: Column, prefix: str = LABEL_PREFIX) -> Column:
    """Profile ``regex_trim``: Unicode-aware pattern, stripped; null when nothing matches.

    Group 1 of the pattern is never empty when it matches, so an empty extract
    means no match. A match of only white space strips to ``''`` and is kept.
    """
    raw = F.regexp_extract(c, label_pattern(prefix, WIDE_SPACE), 1)
    return F.when(raw != F.lit(""), strip_whitespace(raw, WIDE_SPACE))


def label_delimiter(c: Column, prefix: str = LABEL_PREFIX, sep: str = LABEL_SEPARATOR) -> Column:
    """Profile ``delimiter``: quotes stripped, prefix and one space dropped case-insensitively,
    cut at the first separator, Unicode white space stripped."""
    s = strip_quotes(c)
    head = prefix.upper() + " "
    without_prefix = F.when(
        F.startswith(F.upper(s), F.lit(head)), F.substr(s, F.lit(len(head) + 1))
    ).otherwise(s)
    return strip_whitespace(F.substring_index(without_prefix, sep, 1))


def display_label(group: Column, item: Column) -> Column:
    """``group — item`` with a spaced em dash, as charts label a group's leader."""
    return F.concat(group, F.lit(" — "), item)
