"""Structured Streaming jobs: rankings and daily series kept current as files land."""

from tallyrank.streaming.counts import (
    compact,
    current_values,
    daily_counts,
    daily_from_table,
    pair_counts,
    ranked_from_table,
    read_arrivals,
    run_to_table,
)
from tallyrank.streaming.exports import ranked_from_batches, read_export_stream, realign, run_export_counts

__all__ = [
    "compact",
    "current_values",
    "daily_counts",
    "daily_from_table",
    "pair_counts",
    "ranked_from_batches",
    "ranked_from_table",
    "read_arrivals",
    "read_export_stream",
    "realign",
    "run_export_counts",
    "run_to_table",
]
