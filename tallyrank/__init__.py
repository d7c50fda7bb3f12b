"""tallyrank: top items per group over large, messy delimited exports, on Spark.

The library reads vaccination-dose exports (Parquet tables or ``;``-separated
CSV files whose columns are found by keyword), cleans state codes and vaccine
labels under one of three profiles, counts and ranks items within each group
(with or without ties), rolls group leaders up into regional shares, and
compares stage timings across runs. Everything is a lazy Spark DataFrame built
from Spark's own operators; the caller owns the session and runs the action.
"""

__version__ = "0.1.0"
