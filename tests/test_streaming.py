"""Streaming jobs on small made-up arrivals, with a stop and a restart."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from tallyrank.plans import rankings, series
from tallyrank.streaming import counts as streams
from tallyrank.streaming import exports as export_streams

SCHEMA = "record_id string, residence_uf string, vacina_nome string, applied_date string, ingested_at timestamp"


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def arrivals():
    t = datetime.datetime(2022, 1, 1)
    late = datetime.datetime(2023, 6, 1)
    first = [
        ("a", "SP", "COVID-19 ALFA - X", "2021-12-30", t),
        ("b", "SP", "COVID-19 ALFA - X", "2021-12-30", t),
        ("c", "rj", "BETA", "30/12/2021", t),
        ("d", None, "BETA", "2021-12-30", t),
    ]
    second = [
        ("a", "SP", "COVID-19 ALFA - X", "2021-12-30", t),
        ("e", "SP", "GAMA", "2021-12-30", late),
        ("f", "RJ", "BETA", "bad", late),
    ]
    return first, second


def test_ranking_and_daily_streams_resume_without_loss_or_recount(spark, scratch):
    first, second = arrivals()
    landing, table, daily_table = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/daily"
    ck, daily_ck = f"{scratch}/ck", f"{scratch}/daily-ck"
    schema = batch(spark, first).schema
    for rows in (first, second):
        batch(spark, rows).write.mode("append").parquet(landing)
        stream = streams.read_arrivals(spark, landing, schema, files_per_batch=1)
        streams.run_to_table(streams.pair_counts(stream), table, ck).awaitTermination()
        stream = streams.read_arrivals(spark, landing, schema)
        streams.run_to_table(streams.daily_counts(stream), daily_table, daily_ck).awaitTermination()
    everything = batch(spark, first + second)
    assert rows_of(streams.ranked_from_table(spark, table).toPandas()) == rows_of(
        rankings.top_vaccines_ranked(everything).toPandas()
    )
    daily = streams.daily_from_table(spark, daily_table)
    assert rows_of(daily.toPandas()) == rows_of(series.daily_doses_by_state(everything).toPandas())
    assert daily.where(F.col("state") == "SP").first().doses == 4


def test_export_stream_realigns_and_counts_each_file_once(spark, scratch):
    # Made-up export files; the second lists its columns in another order.
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = [
        '"residence_uf";"vacina_nome"\n"SP";"COVID-19 ALFA - X"\n"SP";"BETA"',
        '"vacina_nome";"residence_uf"\n"BETA";"SP"\n"BETA";"RJ"',
    ]
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    layout = ["residence_uf", "vacina_nome"]
    for i, text in enumerate(files):
        with open(f"{landing}/part-{i}.csv", "w", encoding="utf-8") as f:
            f.write(text)
        stream = export_streams.read_export_stream(spark, landing, layout, files_per_batch=1)
        export_streams.run_export_counts(stream, layout, "residence_uf", "vacina_nome", out, ck).awaitTermination()
    got = sorted(tuple(r) for r in export_streams.ranked_from_batches(spark, out).collect())
    assert got == [("RJ", "BETA", 1, 1), ("SP", "ALFA ", 1, 2), ("SP", "BETA", 2, 1)]


def test_headers_of_a_batch_are_read_once(spark, scratch):
    # A made-up export file whose header changes after the batch was aligned.
    os.makedirs(scratch, exist_ok=True)
    path = f"{scratch}/é 1.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("vacina_nome;residence_uf\nBETA;SP")
    layout = ["residence_uf", "vacina_nome"]
    rows = spark.read.csv(path, sep=";", header=True, schema="residence_uf string, vacina_nome string").select("*", "_metadata.file_path")
    batch = spark.createDataFrame(rows.collect(), rows.schema)
    aligned = export_streams.realign(batch, layout, layout)
    with open(path, "w", encoding="utf-8") as f:
        f.write("residence_uf;vacina_nome\nSP;BETA")
    assert [tuple(r) for r in aligned.collect()] == [("SP", "BETA")]


def test_rerun_without_new_files_changes_nothing(spark, scratch):
    first, second = arrivals()
    landing, table, ck = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ck"
    batch(spark, first + second).write.parquet(landing)
    schema = batch(spark, first).schema
    for _ in range(2):
        stream = streams.read_arrivals(spark, landing, schema)
        streams.run_to_table(streams.pair_counts(stream), table, ck).awaitTermination()
    got = streams.ranked_from_table(spark, table).toPandas()
    assert rows_of(got) == rows_of(rankings.top_vaccines_ranked(batch(spark, first + second)).toPandas())


def test_export_stream_refuses_other_headers_and_used_output(spark, scratch):
    # Made-up export files.
    landing, out = f"{scratch}/landing", f"{scratch}/counts"
    os.makedirs(landing)
    layout = ["residence_uf", "vacina_nome"]

    def run(checkpoint):
        stream = export_streams.read_export_stream(spark, landing, layout)
        export_streams.run_export_counts(stream, layout, *layout, out, checkpoint).awaitTermination()

    with open(f"{landing}/a.csv", "w") as f:
        f.write('"residence_uf";"vacina_nome"\n"SP";"BETA"')
    run(f"{scratch}/first")
    with pytest.raises(ValueError, match="results already"):
        run(f"{scratch}/second")
    with open(f"{landing}/b.csv", "w") as f:
        f.write('"residence_uf";"vaccine"\n"SP";"BETA"')
    with pytest.raises(Exception, match="header names differ"):
        run(f"{scratch}/first")


def test_compaction_keeps_values_and_survives_a_stop(spark, scratch):
    first, second = arrivals()
    landing, table, ck = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ck"
    schema, keys = batch(spark, first).schema, ["state", "vaccine"]

    def land(rows):
        batch(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        streams.run_to_table(streams.pair_counts(streams.read_arrivals(spark, landing, schema)), table, ck).awaitTermination()

    def values():
        return sorted(map(tuple, streams.current_values(spark, table, keys, "count").collect()))

    assert streams.compact(spark, table, ck, keys, "count") == -1
    land(first)
    assert streams.compact(spark, table, ck, keys, "count") == 0
    land(second)
    want = [("RJ", "BETA", 2), ("SP", "ALFA ", 3), ("SP", "GAMA", 1)]
    assert values() == want
    # A snapshot that was cut short has files but no marker.
    spark.createDataFrame([("SP", "ALFA ", 99, 1)], "state string, vaccine string, count long, batch_id long").write.parquet(f"{table}/_snapshots/upto-1")
    assert values() == want
    assert streams.compact(spark, table, ck, keys, "count") == streams.compact(spark, table, ck, keys, "count") == 1
    assert values() == want
    files = streams.current_values(spark, table, keys, "count").inputFiles()
    assert files and all("_snapshots/upto-1/" in f for f in files)
    land(first)
    assert values() == [("RJ", "BETA", 3), ("SP", "ALFA ", 5), ("SP", "GAMA", 1)]
