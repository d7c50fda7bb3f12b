"""The vaccination report: one run from export files to every result.

Binds the state and label columns by keyword, reads only those two columns,
counts (state, vaccine) pairs under all three cleaning profiles in a single
scan, stores these counts, and derives from them the three top-N rankings, each
state's leader (the twenty largest) and the leaders' regional shares. Run it from
the command line::

    python -m tallyrank.report EXPORTS_PATH [--out FOLDER] [--top N]

It prints the first rows of each ranking and a per-stage timing summary; with
``--out`` (a folder that must not exist yet) every section is also written as a
Parquet table.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.clean import PROFILE, STATE, VACCINE
from tallyrank.operators.layout import scratch_path, write_table
from tallyrank.plans.exports import Exports
from tallyrank.plans.profiles import profile_top
from tallyrank.plans.rankings import TOP_N, profile_counts
from tallyrank.plans.reports import REGION, leader_share_by_region, state_leaders_top
from tallyrank.sources.exports import FILE

# The report's sections, and the columns that order each of them when printed.
SECTIONS = {
    "ranking": (PROFILE, STATE, "rank", VACCINE),
    "leaders": ("-count", STATE),
    "region_shares": ("-count", REGION),
}


@dataclass
class StageTimes:
    """Wall-clock seconds of the run's stages."""

    seconds: dict[str, float] = field(default_factory=dict)

    def total(self) -> float:
        return sum(self.seconds.values())


def pair_counts(exports: Exports) -> DataFrame:
    """Doses per (profile, state, vaccine) of every record, from one scan."""
    names = exports.names()
    rows = exports.columns([names["state"], names["label"]])
    return profile_counts(rows, group=names["state"], item=names["label"])


def sections_of(counts: DataFrame, n: int = TOP_N) -> dict[str, DataFrame]:
    """Every report section, derived from the counts of :func:`pair_counts`."""
    regex_counts = counts.where(F.col(PROFILE) == "regex").drop(PROFILE)
    ranking = profile_top(counts, n).select(PROFILE, STATE, VACCINE, "count", F.col("rank").cast("bigint"))
    return {
        "ranking": ranking,
        "leaders": state_leaders_top(regex_counts, 20),
        "region_shares": leader_share_by_region(regex_counts),
    }


REPORT_SCHEMA = (
    "section string, profile string, state string, vaccine string, region string, "
    "count bigint, rank bigint, share_pct double, seconds double"
)


def report_table(spark: SparkSession, results: dict[str, DataFrame], times: StageTimes) -> DataFrame:
    """A finished run as one long table: its sections plus a ``timing`` section
    with the seconds of each stage (stage name in ``state``) and the total."""
    stages = [*times.seconds.items(), ("total", times.total())]
    table = spark.createDataFrame([("timing", stage, secs) for stage, secs in stages], "section string, state string, seconds double")
    for name in SECTIONS:
        rows = results[name].withColumn("section", F.lit(name))
        if name != "ranking":
            rows = rows.withColumn(PROFILE, F.lit("regex"))
        if name == "leaders":
            rows = rows.drop("label").withColumn("rank", F.lit(1))
        table = table.unionByName(rows, allowMissingColumns=True)
    columns = [c.strip().split() for c in REPORT_SCHEMA.split(",")]
    return table.select(*[F.col(c).cast(kind) for c, kind in columns])


def run(
    spark: SparkSession, path: str | Sequence[str], out: str | None = None, n: int = TOP_N, file_order: str = FILE
) -> tuple[dict[str, DataFrame], StageTimes]:
    """Runs the report, timing its stages; returns the written sections and the times.

    The text is read once for the counts (and once for the headers); sections are
    written to ``out``, or to the shared checkpoint folder without it.
    """
    times = StageTimes()
    t = time.perf_counter()
    counts = write_table(pair_counts(Exports(spark, path, file_order)), scratch_path(spark, "report-counts"))
    times.seconds["read"] = time.perf_counter() - t
    folder = out.rstrip("/") if out else scratch_path(spark, "report")
    results: dict[str, DataFrame] = {}
    for name, section in sections_of(counts, n).items():
        t = time.perf_counter()
        results[name] = write_table(section, f"{folder}/{name}")
        times.seconds[name] = time.perf_counter() - t
    return results, times


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("path", help="export file, glob or folder")
    parser.add_argument("--out", help="folder to write each section to as Parquet")
    parser.add_argument("--top", type=int, default=TOP_N, help="items per group (default 3)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("vaccination-report").getOrCreate()
    results, times = run(spark, args.path, args.out, args.top)
    for name, order in SECTIONS.items():
        keys = [F.desc(c[1:]) if c.startswith("-") else F.col(c) for c in order]
        print(f"\n[{name}]")
        print(results[name].orderBy(*keys).limit(10).toPandas().to_string(index=False))
    print("\nstage       seconds")
    for stage, secs in times.seconds.items():
        print(f"{stage:<12}{secs:8.2f}")
    print(f"{'total':<12}{times.total():8.2f}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
