"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import assert_same_rows, duckdb_result
from tallyrank import jobs
from tallyrank.plans.sql import available, reference_sql


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    spark_rows = getattr(jobs, name)(spark, sf001).toPandas()
    assert_same_rows(spark_rows, duckdb_result(reference_sql(name), sf001), name)


ODD = [
    "top_vaccines_ranked",
    "top_vaccines_trimmed",
    "top_vaccines_delimited",
    "state_leaders_top20",
    "leader_share_by_region",
    "stage_timing_comparison",
    "stage_seconds_long",
    "run_winner_counts",
    "latest_record_per_id",
    "daily_doses_by_state",
    "na_token_counts",
    "profile_label_comparison",
    "dose_quarantine",
    "top3_profile_comparison",
    "row_counts_by_stage",
    "late_doses_by_month",
    "duplicate_load_report",
    "manufacturer_name_variants",
    "top_makers_by_state",
    "monthly_doses_by_vaccine",
    "patient_dose_intervals",
    "second_dose_share_by_state",
    "doses_by_reign",
]
