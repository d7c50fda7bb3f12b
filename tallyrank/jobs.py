"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A tables folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``dose_records`` (one row per dose, as exported), ``run_timings`` (stage timings
of ranking runs). Each job reads what it needs and returns a lazy DataFrame; the
caller runs the action. From the command line::

    python -m tallyrank.jobs JOB TABLES_DIR [--out FOLDER] [--show N]
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators.clean import clean_pairs
from tallyrank.operators.clean import null_na_tokens as null_tokens_to_null
from tallyrank.operators.layout import scratch_path, write_table
from tallyrank.plans import history, loads, misspellings, profiles, quality, rankings, reports, series, timings
from tallyrank.sources.exports import select_by_keywords as select_columns

# Words in the names of the columns that hold each role.
DOSE_ROLES = {"state": ("uf",), "label": ("nome", "vacina"), "site_state": ("uf", "facility"), "document": ("documento",)}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dose_records")


def _timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_timings")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.vaccine_counts(_doses(spark, tables_dir), "regex")


# Rankings -------------------------------------------------------------------


def top_vaccines_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three vaccines per state, ties kept (profile regex)."""
    return rankings.top_vaccines_ranked(_doses(spark, tables_dir))


def top_vaccines_ranked_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly three vaccines per state (profile regex), ties at the cut by label."""
    return rankings.top_vaccines_ranked_exact(_doses(spark, tables_dir))


def top_vaccines_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly three vaccines per state (profile regex_trim, tokens as null)."""
    return rankings.top_vaccines_trimmed(_doses(spark, tables_dir))


def top_vaccines_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly three vaccines per state (profile delimiter)."""
    return rankings.top_vaccines_delimited(_doses(spark, tables_dir))


def top_vaccines_delimited_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three vaccines per state, ties kept (profile delimiter)."""
    return rankings.top_vaccines_delimited_ties(_doses(spark, tables_dir))


def vaccine_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per (state, vaccine) under profile regex."""
    return _counts(spark, tables_dir)


def vaccine_rank_in_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (state, vaccine) with its competition rank."""
    return rankings.vaccine_rank_in_state(_counts(spark, tables_dir))


def vaccine_position_in_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (state, vaccine) with a unique position."""
    return rankings.vaccine_position_in_state(_counts(spark, tables_dir))


def state_leader_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vaccines tied at their state's largest count."""
    return rankings.state_leader_rows(_counts(spark, tables_dir))


def first_leader_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leader per state, a tie to the smaller label."""
    return rankings.first_leader_per_state(_counts(spark, tables_dir))


def top_vaccines_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows of the flagship ranking, numbered."""
    return rankings.top_vaccines_preview(top_vaccines_ranked(spark, tables_dir))


def national_top_vaccines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty labels with most doses over all states."""
    return rankings.national_top_vaccines(_doses(spark, tables_dir))


def top_vaccines_by_facility_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three vaccines per facility state, ties kept."""
    return rankings.top_vaccines_by_facility_state(_doses(spark, tables_dir))


def top_facilities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three facilities per residence state, ties kept."""
    return rankings.top_facilities_by_state(_doses(spark, tables_dir))


def top_manufacturers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three manufacturer names per state, ties kept."""
    return rankings.top_manufacturers_by_state(_doses(spark, tables_dir))


def approx_top_vaccines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top three vaccines per state from bounded sketches."""
    return rankings.approx_top_vaccines(_doses(spark, tables_dir))


# Regions and leaders --------------------------------------------------------


def state_leaders_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest state leaders with region and display label."""
    return reports.state_leaders_top(_counts(spark, tables_dir), 20)


def leader_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region colour of each of the twenty largest state leaders."""
    return reports.leader_colors(state_leaders_top20(spark, tables_dir))


def leader_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaders' doses per region with percentages."""
    return reports.leader_share_by_region(_counts(spark, tables_dir))


def leader_share_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaders' regional shares with printable percentage labels."""
    return reports.leader_share_labels(leader_share_by_region(spark, tables_dir))


def vaccine_counts_with_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state vaccine counts with the state's region."""
    return reports.vaccine_counts_with_region(_counts(spark, tables_dir))


def vaccine_counts_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per (region, vaccine)."""
    return reports.vaccine_counts_by_region(_counts(spark, tables_dir))


def top_vaccines_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three vaccines per region, ties kept."""
    return reports.top_vaccines_by_region(vaccine_counts_by_region(spark, tables_dir))


def dose_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable doses per region with percentages."""
    return reports.dose_share_by_region(_doses(spark, tables_dir))


def state_dose_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable doses per state with percentages."""
    return reports.state_dose_share(_doses(spark, tables_dir))


# Cleaning and quality -------------------------------------------------------


def select_by_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State, label, facility state and document id of every record, found by words in the column names."""
    return select_columns(_doses(spark, tables_dir), DOSE_ROLES, fallback_first=["document"])


def null_na_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and label with missing-value tokens as null, one row per record."""
    doses = _doses(spark, tables_dir).select("record_id", "residence_uf", "vacina_nome")
    return null_tokens_to_null(doses, ["residence_uf", "vacina_nome"])


def na_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each missing-value token in each string column."""
    return quality.na_token_counts(_doses(spark, tables_dir))


def unmapped_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State codes outside the 27-state map with their row counts."""
    return quality.unmapped_state_codes(_doses(spark, tables_dir))


def row_counts_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of the flagship run."""
    return quality.stage_row_counts(_doses(spark, tables_dir))


def _pairs_table(spark: SparkSession, tables_dir: str, profile: str, out: str | None) -> DataFrame:
    pairs = clean_pairs(_doses(spark, tables_dir), profile=profile, keep=["record_id"])
    if out is None:
        return pairs
    return write_table(pairs, out)


def clean_pairs_regex(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned (record_id, state, vaccine) rows under profile regex, written as a
    Parquet table for reuse (under the shared checkpoint folder unless ``out`` is given)."""
    return _pairs_table(spark, tables_dir, "regex", out or scratch_path(spark, "clean_pairs_regex"))


def clean_pairs_trimmed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned (record_id, state, vaccine) rows under profile regex_trim."""
    return _pairs_table(spark, tables_dir, "regex_trim", out)


def clean_pairs_delimited(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned (record_id, state, vaccine) rows under profile delimiter."""
    return _pairs_table(spark, tables_dir, "delimiter", out)


def dose_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes usable and quarantined records apart and returns the quarantine list.

    One pass tags every record with its reason and writes the table partitioned
    by status (``usable`` or ``quarantined``); the returned rows are read back
    from the quarantined partition only.
    """
    out = out or scratch_path(spark, "dose_quarantine")
    tagged = quality.with_quarantine_reason(_doses(spark, tables_dir))
    from pyspark.sql import functions as F

    tagged = tagged.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantined"))
    )
    written = write_table(tagged, out, partition_by=["status"])
    return written.where(F.col("status") == "quarantined").select("record_id", "reason")


def misspelt_vaccine_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccines of the delimiter profile at most two edits from a more frequent one."""
    return misspellings.misspelt_labels(clean_pairs(_doses(spark, tables_dir), profile="delimiter"))


def profile_label_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw label with what the three profiles make of it."""
    return profiles.profile_label_comparison(_doses(spark, tables_dir))


def top3_profile_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pairs each profile's top three holds."""
    return profiles.top3_profile_comparison(_doses(spark, tables_dir))


def leader_profile_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's leader under each profile."""
    return profiles.leader_profile_comparison(_doses(spark, tables_dir))


def latest_record_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest ingested version of every record."""
    return quality.latest_record_per_id(_doses(spark, tables_dir))


def daily_doses_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per state and application day."""
    return series.daily_doses_by_state(_doses(spark, tables_dir))


def monthly_doses_by_vaccine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per application month and vaccine (profile regex)."""
    return series.monthly_doses_by_vaccine(_doses(spark, tables_dir))


def patient_dose_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, doses and the gaps between consecutive doses."""
    return series.patient_dose_intervals(_doses(spark, tables_dir))


def second_dose_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state of first dose, patients and the share with a second dose."""
    return series.second_dose_share_by_state(_doses(spark, tables_dir))


def late_doses_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application month, doses that landed more than 30 days late."""
    return series.late_doses_by_month(_doses(spark, tables_dir))


def manufacturer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manufacturer spelling with its folded maker name and rows."""
    return quality.manufacturer_name_variants(_doses(spark, tables_dir))


def top_makers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three makers (folded manufacturer names) per state, ties kept."""
    return quality.top_makers_by_state(_doses(spark, tables_dir))


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feeding system, repeated rows and re-sent record ids."""
    return quality.duplicate_load_report(_doses(spark, tables_dir))


def vaccinated_patients_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients and doses by state, age decade and sex, with every subtotal."""
    return history.vaccinated_patients_by_group(_doses(spark, tables_dir))


def vaccine_sequence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which patients received vaccines, with the patients of each."""
    return history.vaccine_sequence_counts(_doses(spark, tables_dir))


def leader_changes_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's first leading vaccine and every later takeover."""
    return history.leader_changes_by_state(_doses(spark, tables_dir))


def doses_by_reign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses of each state while one vaccine led it, and the leader's share of them."""
    return history.doses_by_reign(_doses(spark, tables_dir))


def record_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new value of every column that a re-sent record changed."""
    return history.record_corrections(_doses(spark, tables_dir))


def patients_by_period(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Distinct patients per state by month, year and to date, from daily summaries written to ``out``
    (a new folder under the shared checkpoint folder unless given)."""
    sketches = series.daily_patient_sketches(_doses(spark, tables_dir))
    return series.patients_by_period(write_table(sketches, out or scratch_path(spark, "daily-patients")))


def merge_dose_loads(spark: SparkSession, tables_dir: str, store: str | None = None, bucket_rows: int = 250_000) -> DataFrame:
    """Merges each month's load into a kept table of current records and returns the log of all loads.

    The table lies in ``store`` (a new folder under the shared checkpoint folder unless given), in
    buckets of about ``bucket_rows`` records. Run again with the same folder, the job goes on after
    the last merged load.
    """
    doses = _doses(spark, tables_dir)
    kept = loads.RecordStore(spark, store or scratch_path(spark, "current-records"), buckets=doses.count() // bucket_rows + 1)
    return loads.merge_monthly_loads(kept, doses)


# Run timings ----------------------------------------------------------------


def engine_speed_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, whether one engine is really faster than another."""
    return timings.engine_speed_verdicts(_timings(spark, tables_dir))


def spark_speedup_by_input_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many times faster Spark is than each other engine, by input size."""
    return timings.spark_speedup_by_input_size(_timings(spark, tables_dir))


def stage_timing_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engines side by side per run and stage, with each stage's winner."""
    return timings.stage_timing_comparison(_timings(spark, tables_dir))


def stage_seconds_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage timings in long form, total included."""
    return timings.stage_seconds_long(_timings(spark, tables_dir))


def run_winner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins per stage and engine over compared runs."""
    return timings.run_winner_counts(stage_timing_comparison(spark, tables_dir))


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of this module by name."""
    module = sys.modules[__name__]
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == __name__ and not name.startswith("_") and name not in ("read_table", "available", "main")
    }


def main(argv: Sequence[str] | None = None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(description="Run one tallyrank job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (the folder must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyrank-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
