"""Physical plans: pruned scans, pushed filters, group limits and no Python."""

from __future__ import annotations

import os

from tallyrank import jobs


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    cut = text.find("== Initial Plan ==")
    return text if cut < 0 else text[:cut]


def test_flagship_reads_two_columns_with_pushed_filters(spark, sf001):
    df = jobs.top_vaccines_ranked(spark, sf001)
    plan = final_plan(df)
    assert "ReadSchema: struct<residence_uf:string,vacina_nome:string>" in df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(residence_uf), IsNotNull(vacina_nome)]" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_stage_row_counts_scan_once(spark, sf001):
    plan = final_plan(jobs.row_counts_by_stage(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_share_total_reuses_the_main_shuffle(spark, sf001):
    plan = final_plan(jobs.state_dose_share(spark, sf001))
    assert "ReusedExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_profile_comparison_reads_the_source_once(spark, sf001):
    plan = final_plan(jobs.top3_profile_comparison(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "SortMergeJoin" not in plan


def test_patient_series_read_only_their_columns(spark, sf001):
    plan = final_plan(jobs.patient_dose_intervals(spark, sf001))
    assert "ReadSchema: struct<record_id:string,patient_key:string,applied_date:string,ingested_at:" in plan


def test_intervals_shuffle_no_record_ids_and_no_whole_rows(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as for tables too large to be broadcast unasked
    try:
        plan = jobs.patient_dose_intervals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" not in plan
    windows = [line for line in plan.splitlines() if " Window [lag(" in line]
    assert windows and not any("record_id" in line for line in windows)


def test_doses_are_listed_after_the_shuffle(spark, sf001):
    plan = final_plan(jobs.vaccine_sequence_counts(spark, sf001))
    # Plan text lists parents above children.
    assert plan.index("partial_collect_list") < plan.index("Exchange hashpartitioning(patient_key")


def test_dominant_facility_is_combined_before_the_shuffle(spark, sf001):
    import re

    plan = final_plan(jobs.top_facilities_by_state(spark, sf001))
    # Plan text lists parents above children, so "below" means "runs before".
    pair_shuffle = re.search(r"Exchange hashpartitioning\(state#\d+, facility_key#\d+", plan).start()
    state_shuffle = re.search(r"Exchange hashpartitioning\(state#\d+, \d+\)", plan).start()
    partial_limit = re.search(r"WindowGroupLimit .*Partial", plan).start()
    assert plan.index("partial_count") > pair_shuffle
    assert state_shuffle < partial_limit < pair_shuffle


def test_record_versions_shuffle_once(spark, sf001):
    plan = final_plan(jobs.duplicate_load_report(spark, sf001))
    assert plan.count("Exchange hashpartitioning(source_system") == 2
    assert plan.count("Exchange") == 2


def test_tasks_of_the_load_report_hold_a_bounded_number_of_rows(spark, sf001, monkeypatch):
    from tallyrank.plans import quality

    monkeypatch.setattr(quality, "PARTITION_ROWS", 100)
    rows = jobs.read_table(spark, sf001, "dose_records").count()
    plan = final_plan(jobs.duplicate_load_report(spark, sf001))
    assert f", {rows // 100 + 1}), REPARTITION_BY_NUM" in plan


def test_patient_keys_are_shuffled_once(spark, sf001):
    plan = final_plan(jobs.vaccinated_patients_by_group(spark, sf001))
    shuffles = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len([keys for keys in shuffles if "patient_key" in keys.split("), ")[0]]) == 1
