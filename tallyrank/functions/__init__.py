"""Column-level functions: label cleaning, missing-value tokens, dates, formats."""

from tallyrank.functions.dates import parse_day
from tallyrank.functions.formatting import format_measure, percent_label, stage_total
from tallyrank.functions.labels import (
    LABEL_PREFIX,
    UNICODE_SPACE,
    display_label,
    label_delimiter,
    label_pattern,
    label_regex,
    label_regex_trim,
    normalize_code,
    strip_quotes,
    strip_whitespace,
)
from tallyrank.functions.tokens import NA_TOKENS, is_token, null_if_token

__all__ = [
    "LABEL_PREFIX",
    "NA_TOKENS",
    "UNICODE_SPACE",
    "display_label",
    "format_measure",
    "is_token",
    "label_delimiter",
    "label_pattern",
    "label_regex",
    "label_regex_trim",
    "normalize_code",
    "null_if_token",
    "parse_day",
    "percent_label",
    "stage_total",
    "strip_quotes",
    "strip_whitespace",
]
