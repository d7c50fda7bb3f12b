"""Sources: Parquet tables and ``;``-separated export files."""

from tallyrank.sources.exports import (
    CSV_DIALECT,
    DEFAULT_ROLES,
    aligned_records,
    bind_columns,
    bound_names,
    drop_truncated_records,
    field_count,
    first_lines,
    header_check,
    header_columns,
    line_index,
    numbered_lines,
    positions_of,
    read_columns,
    record_width_report,
    require_same_names,
)

__all__ = [
    "CSV_DIALECT",
    "DEFAULT_ROLES",
    "aligned_records",
    "bind_columns",
    "bound_names",
    "field_count",
    "first_lines",
    "header_check",
    "header_columns",
    "line_index",
    "numbered_lines",
    "positions_of",
    "read_columns",
    "record_width_report",
    "require_same_names",
]
