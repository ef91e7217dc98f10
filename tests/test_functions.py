"""Column expressions: exact ratios, month arithmetic, time and length rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.functions import canonical_time, exact_ratio, fit_to_limit, fits_limit, month_name, months_since, utc_date


@pytest.mark.parametrize(
    "a,b,places,want",
    [
        (201, 200, 2, Decimal("1.01")),
        (100, 32, 2, Decimal("3.13")),
        (100, 20001, 2, Decimal("0.00")),
        (1, 0, 2, None),
        (1, None, 2, None),
        (None, 3, 2, None),
        (61, 2, 0, Decimal("31")),
        (-61, 2, 0, Decimal("-31")),
        (5, 2, 0, Decimal("3")),
        (-5, 2, 0, Decimal("-3")),
        (1, 3, 2, Decimal("0.33")),
        (2, 3, 2, Decimal("0.67")),
        (10**15 + 1, 2 * 10**9, 2, Decimal("500000.00")),
    ],
)
def test_exact_ratio(spark, a, b, places, want):
    df = spark.createDataFrame([(a, b)], "a bigint, b bigint")
    got = df.select(exact_ratio(F.col("a"), F.col("b"), places).alias("r")).first()["r"]
    assert got == want


def test_exact_ratio_of_cents(spark):
    df = spark.createDataFrame([(Decimal("61.00"), 2), (Decimal("-0.50"), 1), (Decimal("0.49"), 1)], "m decimal(20,2), u bigint")
    got = [r["r"] for r in df.select(exact_ratio((F.col("m") * 100).cast("bigint"), F.col("u"), 0, numerator_places=2).alias("r")).collect()]
    assert got == [Decimal("31"), Decimal("-1"), Decimal("0")]


def test_months_since_and_names(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2024, 11, 1)), (dt.date(2024, 10, 1), dt.date(2024, 12, 1))], "a date, b date")
    rows = df.select(months_since("a", "b").alias("p"), month_name("a").alias("n")).collect()
    assert [r["p"] for r in rows] == [2, -2]
    assert [r["n"] for r in rows] == ["January  ", "October  "]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t").alias("d")).first()["d"] == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "text,want",
    [
        ("07:05:00", "07:05:00"),
        ("7:05", "07:05:00"),
        (" 07:05 ", "07:05:00"),
        ("07:15:00.250", "07:15:00"),
        ("23:59:59", "23:59:59"),
        ("0:00", "00:00:00"),
        ("6:00 PM", None),
        ("07.30.00", None),
        ("25:10:00", None),
        ("12:60", None),
        ("", None),
        ("7:5", None),
        (None, None),
    ],
)
def test_canonical_time(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(canonical_time("t").alias("c")).first()["c"] == want


def test_length_rule_counts_characters_and_trailing_spaces(spark):
    rows = [("é" * 10,), ("abcdefghij   ",), (" abcdefghij",), ("abc\t       ",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(fits_limit("s", 10).alias("ok"), fit_to_limit("s", 10).alias("cut")).collect()
    assert [r["ok"] for r in got] == [True, True, False, True, True]
    assert got[1]["cut"] == "abcdefghij"
    assert got[3]["cut"] == "abc\t      "
