"""Label, token, date and format functions on hand-derived edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyrank.functions import (
    NA_TOKENS,
    label_delimiter,
    label_regex,
    label_regex_trim,
    null_if_token,
    parse_day,
    percent_label,
    stage_total,
    strip_whitespace,
)
from tallyrank.operators.clean import clean_pairs

# (raw label, regex profile, regex_trim profile, delimiter profile); None means
# the profile gives no vaccine for that label.
LABELS = [
    ("COVID-19 ALFA", "ALFA", "ALFA", "ALFA"),
    ("COVID-19 ALFA - LAB", "ALFA ", "ALFA", "ALFA"),
    ("COVID-19 DELTA-X - LAB", "DELTA", "DELTA", "DELTA-X"),
    ("covid-19 ALFA - LAB", "covid", "covid", "ALFA"),
    ("COVID-19\tALFA", "ALFA", "ALFA", "COVID-19\tALFA"),
    ("COVID-19", "COVID", "COVID", "COVID-19"),
    ("COVID-19 ", "COVID", "COVID", ""),
    ("COVID-19 - X", "COVID", "COVID", "- X"),
    ("-SEM NOME", "", None, "-SEM NOME"),
    (" ", " ", "", ""),
    ("ALFA\t- LAB", "ALFA\t", "ALFA", "ALFA\t- LAB"),
    ("COVID-19\u00a0ALFA", "COVID", "ALFA", "COVID-19\u00a0ALFA"),
    ('"OMEGA"', '"OMEGA"', '"OMEGA"', "OMEGA"),
    ("COVID-19  BETA - X", "BETA ", "BETA", "BETA"),
    ("COVID-19 GAMA - ", "GAMA ", "GAMA", "GAMA"),
    *[(f"COVID-19{c}ALFA{c}", "COVID", "ALFA", f"COVID-19{c}ALFA{c}") for c in "\x1c\x1d\x1e\x1f"],
    *[(f"{c}ALFA {c}- LAB", f"{c}ALFA {c}", "ALFA", f"{c}ALFA {c}- LAB") for c in "\x1c\x1d\x1e\x1f"],
    ("COVID-19  ZETA\u3000", "ZETA\u3000", "ZETA", "ZETA"),
]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(r[0],) for r in LABELS], "raw string")


def test_profiles_match_hand_derived_values(labels):
    rows = labels.select(
        "raw",
        label_regex(F.col("raw")).alias("r"),
        label_regex_trim(F.col("raw")).alias("t"),
        label_delimiter(F.col("raw")).alias("d"),
    ).collect()
    got = {row["raw"]: (row["r"], row["t"], row["d"]) for row in rows}
    for raw, r, t, d in LABELS:
        assert got[raw] == (r, t, d), raw


def test_strip_whitespace_is_unicode_aware(spark):
    df = spark.createDataFrame([("\t  A B  \n",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_whitespace(F.col("s"))).collect()] == ["A B", "", None]


def test_null_if_token_is_exact(spark):
    values = list(NA_TOKENS) + [" NA", "na", "NA ", "SP"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r[0] for r in df.select(null_if_token(F.col("v"))).collect()]
    assert out[: len(NA_TOKENS)] == [None] * len(NA_TOKENS)
    assert out[len(NA_TOKENS):] == [" NA", "na", "NA ", "SP"]


def test_parse_day_accepts_two_forms_and_rejects_the_rest(spark):
    cases = [
        ("2021-03-04", datetime.date(2021, 3, 4)),
        ("04/03/2021", datetime.date(2021, 3, 4)),
        ("1900-01-01", datetime.date(1900, 1, 1)),
        ("2021-02-29", None),
        ("31/04/2022", None),
        ("2021-3-4", None),
        (" 2021-03-04", None),
        ("2021/03/04", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    got = [r[0] for r in df.select(parse_day(F.col("d"))).collect()]
    assert got == [want for _, want in cases]


def test_percent_label_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(6.25,), (56.25,), (37.5,), (0.04,), (99.95,)], "p double")
    assert [r[0] for r in df.select(percent_label(F.col("p"))).collect()] == ["6.3%", "56.3%", "37.5%", "0.0%", "100.0%"]


def test_stage_total_treats_null_as_zero(spark):
    df = spark.createDataFrame([(1.5, None, 0.25)], "a double, b double, c double")
    assert df.select(stage_total([F.col("a"), F.col("b"), F.col("c")])).first()[0] == 1.75


def test_clean_pairs_drop_rules(spark):
    # Made-up rows covering nulls, tokens, blanks and quotes in both keys.
    rows = [
        ("1", "sp", "COVID-19 ALFA"),
        ("2", None, "ALFA"),
        ("3", "RJ", None),
        ("4", "NA", "ALFA"),
        ("5", "RJ", "NULL"),
        ("6", '""', "ALFA"),
        ("7", " ", "ALFA"),
        ("8", "MG", "-X"),
        ("9", "BA", '"'),
    ]
    df = spark.createDataFrame(rows, "record_id string, residence_uf string, vacina_nome string")

    def ids(profile):
        return sorted(r[0] for r in clean_pairs(df, profile=profile, keep=["record_id"]).collect())

    assert ids("regex") == ["1", "4", "5", "6", "7", "8", "9"]
    assert ids("regex_trim") == ["1", "6", "7", "9"]
    assert ids("delimiter") == ["1", "4", "5", "7", "8"]


def test_fold_maker(spark):
    from tallyrank.functions.makers import fold_maker

    names = [
        ("Biotec Maré Alta S.A.", "BIOTEC MARE ALTA"),
        ("LAB. VALE VERDE LTDA", "LABORATORIO VALE VERDE"),
        ("INST. SERRA AZUL", "INSTITUTO SERRA AZUL"),
        ("Farma  Kappa S/A", "FARMA KAPPA"),
        ("Labcorp", "LABCORP"),
        ("Sa Saúde", "SA SAUDE"),
    ]
    df = spark.createDataFrame([(n,) for n, _ in names], "name string")
    assert [r[0] for r in df.select(fold_maker(F.col("name"))).collect()] == [want for _, want in names]
