"""The command-line report on a small made-up export."""

from __future__ import annotations

import os

from tallyrank import report


def test_report_runs_end_to_end(spark, scratch, capsys):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write('"id";"residence_uf";"vacina_nome"\n"1";"SP";"COVID-19 ALFA - LAB"\n"2";"SP";"BETA"\n"3";"RJ";"BETA"')
    results, times = report.run(spark, folder)
    ranking = {tuple(r) for r in results["ranking"].where("profile = 'regex'").collect()}
    assert ranking == {("regex", "SP", "ALFA ", 1, 1), ("regex", "SP", "BETA", 1, 1), ("regex", "RJ", "BETA", 1, 1)}
    assert {r.profile for r in results["ranking"].collect()} == {"regex", "regex_trim", "delimiter"}
    assert sorted(r.state for r in results["leaders"].collect()) == ["RJ", "SP"]
    assert abs(sum(r.share_pct for r in results["region_shares"].collect()) - 100.0) < 1e-9
    table = report.report_table(spark, results, times)
    assert table.where("section = 'timing' AND state = 'total'").count() == 1
    assert report.main([folder]) == 0
    assert "[ranking]" in capsys.readouterr().out


def test_report_of_many_groups_is_whole(spark, scratch):
    # Made-up records: one label for each of 120,000 made-up group codes.
    rows = spark.range(120_000).selectExpr("concat_ws(';', id, concat('G', id), 'BETA') AS value")
    header = spark.createDataFrame([("id;residence_uf;vacina_nome",)], "value string")
    header.union(rows).coalesce(1).write.text(scratch)
    results, times = report.run(spark, scratch)
    table = report.report_table(spark, results, times)
    assert table.where("section = 'ranking'").groupBy("profile").count().where("count = 120000").count() == 3


def test_jobs_command_line(spark, sf0001, scratch, capsys):
    from tallyrank import jobs

    assert "top_vaccines_ranked" in jobs.available() and "main" not in jobs.available()
    assert jobs.main(["state_dose_share", sf0001, "--show", "3"]) == 0
    assert "share_pct" in capsys.readouterr().out
    out = f"{scratch}/result"
    assert jobs.main(["top_vaccines_ranked", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.top_vaccines_ranked(spark, sf0001).count()
