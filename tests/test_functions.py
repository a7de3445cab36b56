"""Scalar text rules against worked cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadflow.functions import text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "value,expected",
    [(" Acme, Inc. ", "acmeinc"), ("A&B-Co", "a&b-co"), (" , . ", ""), (None, None), (" Zeta Ltd.\t", "zetaltd")],
)
def test_company_slug(spark, value, expected):
    assert one(spark, text.company_slug, value) == expected


@pytest.mark.parametrize(
    "value,first,last",
    [
        ("Solo", "Solo", ""),
        ("Ann  Lee", "Ann", " Lee"),
        (" Lead X", "", "Lead X"),
        ("Bo van Dyk, CPA", "Bo", "van Dyk, CPA"),
        (None, "", ""),
    ],
)
def test_split_name(spark, value, first, last):
    assert one(spark, text.first_name, value) == first
    assert one(spark, text.last_name, value) == last


@pytest.mark.parametrize(
    "value,expected",
    [("a@X.example", "X.example"), ("a@b@c", "b"), ("a@", ""), ("abc", None), ("", None), (None, None)],
)
def test_email_domain(spark, value, expected):
    assert one(spark, text.email_domain, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [(Decimal("15000000"), "15000000"), (Decimal("2500000.5"), "2500000.5"), (Decimal("0"), "0"),
     (Decimal("10.10"), "10.1"), (None, None)],
)
def test_money_text(spark, value, expected):
    assert one(spark, text.money_text, value, "decimal(38,2)") == expected


def test_py_strip_matches_python(spark):
    # Made-up values padded with every kind of white space Python strips.
    samples = ["  x y \n", "\x1c\x85a　", "plain", "​zero-width stays​", ""]
    got = [one(spark, text.py_strip, s) for s in samples]
    assert got == [s.strip() for s in samples]


@pytest.mark.parametrize(
    "value,expected",
    [(" HTTPS://Social.example/in/Ann/?trk=1 ", "https://social.example/in/ann"),
     ("https://social.example/in/bo//", "https://social.example/in/bo"), (None, None)],
)
def test_normalize_profile_link(spark, value, expected):
    assert one(spark, text.normalize_profile_link, value) == expected


def test_null_tokens_exact(spark):
    from leadflow.schemas import NULL_TOKENS

    kept = ["Nan", " NA", "none", "N/A ", "0"]
    for token in NULL_TOKENS:
        assert one(spark, text.null_tokens_to_null, token) is None
    for value in kept:
        assert one(spark, text.null_tokens_to_null, value) == value


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(df.select(text.utc_date("t").alias("d")).first().d) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
