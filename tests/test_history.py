"""Patient, leader and record histories on small tables with stated results."""

from __future__ import annotations

from datetime import date, datetime

from tallyrank.plans import history, timings

COLUMNS = ["record_id", "ingested_at", "patient_key", "residence_uf", "patient_age", "patient_sex", "vacina_nome", "applied_date"]
SCHEMA = "record_id string, ingested_at timestamp, patient_key string, residence_uf string, patient_age string, patient_sex string, vacina_nome string, applied_date string"
MAY, JUNE = datetime(2021, 5, 1), datetime(2021, 6, 1)
# Made up for the test.
ROWS = [
    ("r1", MAY, "p1", "sp", "39", "F", "COVID-19 ALFA - LAB", "2021-01-01"),
    ("r1", MAY, "p1", "sp", "39", "F", "COVID-19 ALFA - LAB", "2021-01-01"),  # a repeated load
    ("r2", MAY, "p1", "SP", "40", "F", "BETA", "01/02/2021"),
    ("r3", MAY, "p2", "SP", "x", None, "BETA", "2021-02-01"),
    ("r3", JUNE, "p2", None, "7", None, "BETA", "2021-02-01"),
    ("r4", MAY, "p3", "SP", "1000", "M", "BETA", "2021-02-30"),  # no such day
    ("r5", MAY, "p3", "SP", "105", "M", "", "2021-02-03"),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_vaccinated_patients_by_group(spark):
    got = {tuple(r)[:6]: tuple(r)[6:] for r in history.vaccinated_patients_by_group(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got[True, True, True, None, None, None] == (3, 5)
    assert got[False, True, True, "SP", None, None] == (2, 4)
    assert got[False, True, True, None, None, None] == (1, 1)  # the state is null, not taken together
    assert got[True, False, True, None, 30, None] == (1, 1)
    assert got[True, False, True, None, 40, None] == (1, 1)
    assert got[True, False, True, None, 0, None] == (1, 1)
    assert got[True, False, True, None, 100, None] == (1, 1)
    assert got[True, False, True, None, None, None] == (1, 1)
    assert got[True, True, False, None, None, "F"] == (1, 2)


def test_vaccine_sequence_counts(spark):
    assert rows(history.vaccine_sequence_counts(spark.createDataFrame(ROWS, SCHEMA))) == [("ALFA > BETA", 2, 1), ("BETA", 1, 1)]


def test_leader_changes_by_state(spark):
    assert rows(history.leader_changes_by_state(spark.createDataFrame(ROWS, SCHEMA))) == [
        ("SP", date(2021, 1, 1), "ALFA ", 2, None),
    ]
    more = [*ROWS, ("r6", MAY, "p9", "SP", None, None, "BETA", "2021-02-09"), ("r7", MAY, "p9", "SP", None, None, "AAA", "2021-02-09")]
    assert rows(history.leader_changes_by_state(spark.createDataFrame(more, SCHEMA))) == [
        ("SP", date(2021, 1, 1), "ALFA ", 2, None),
        ("SP", date(2021, 2, 9), "BETA", 3, "ALFA "),
    ]


def test_record_corrections(spark):
    assert rows(history.record_corrections(spark.createDataFrame(ROWS, SCHEMA))) == [
        ("r3", JUNE, "patient_age", "x", "7"),
        ("r3", JUNE, "residence_uf", "SP", None),
    ]


def test_spark_speedup_by_input_size(spark):
    log = [
        ("a", "spark", 10, 1.0, None, 1.0), ("a", "pandas", 10, 4.0, 0.0, 0.0), ("a", "pandas", 10, 4.0, 0.0, 0.0),
        ("b", "spark", 2_684_354_560, 2.0, 0.0, 0.0), ("b", "pandas", 10, 1.0, 0.0, 0.0),
        ("c", "spark", 10**12, 2.0, 0.0, 0.0), ("c", "python", 10, 2.0, 0.0, 0.0),
        ("d", "spark", 10, None, None, None), ("d", "python", 10, 2.0, 0.0, 0.0),
        ("e", "python", 10, 2.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(log, "run_id string, engine string, input_bytes long, read_s double, transform_s double, aggregate_s double")
    assert rows(timings.spark_speedup_by_input_size(df)) == [("pandas", 2_684_354_560, 2, 1, 1.25), ("python", None, 1, 0, 1.0)]
