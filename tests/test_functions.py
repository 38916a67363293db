"""Scalar rules on hand-picked inputs, Unicode white space included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skuflow import functions as fx


def _apply(spark, fn, values, in_type="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {in_type}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


NBSP = " "


def test_normalise_code(spark):
    raw = ["SKU_100010", "sku.100010", " sku 100010 ", "SKU__100010", "SKU - 1", "SKU/1", "###", None,
           "sku-100010" + NBSP, "\tsku 100010\n", "SKU-1.2_3"]
    assert _apply(spark, fx.normalise_code, raw) == [
        "SKU-100010", "SKU-100010", "SKU-100010", "SKU-100010", "SKU---1", "SKU1", "", None,
        "SKU-100010", "SKU-100010", "SKU-1-2-3",
    ]


def test_parse_dirty_number(spark):
    raw = ["1234.5 USD", "$1,234.50", "-3", "(12)", "1e3", "1.234,56", "15%", "31.0", "1.2.3", "5-",
           "abc", None, ".5", "5.", "-", ""]
    assert _apply(spark, fx.parse_dirty_number, raw) == [
        1234.5, 1234.5, -3.0, 12.0, 13.0, 1.23456, 15.0, 31.0, None, None, None, None, 0.5, 5.0, None, None,
    ]


def test_parse_number(spark):
    raw = ["12.5", "1e3", "7 USD", "1d", "NaN", "Infinity", "1e999", "0x1p3", " 4.25 ", "n/a", None, "-2", "+.5"]
    assert _apply(spark, fx.parse_number, raw) == [
        12.5, 1000.0, None, None, None, None, None, None, 4.25, None, None, -2.0, 0.5,
    ]


def test_parse_date(spark):
    raw = ["2024-03-05", "2024-03-05 00:00:00", "2024-03-05 13:45:59", "2024-02-30", "2024-13-01",
           "unknown", "05/03/2024", None, " 2024-03-05", "2024-3-5", "2024-03-05 25:00:00", "12024-03-05"]
    d = dt.date(2024, 3, 5)
    assert _apply(spark, fx.parse_date, raw) == [d, d, d, None, None, None, None, None, None, None, None, None]


def test_parse_flag(spark):
    raw = ["True", "true", "1", "YES", "yes", " yes", "y", "1.0", None, "no", "0", "TRUE"]
    assert _apply(spark, fx.parse_flag, raw) == [True, True, True, True, True, False, False, False, False,
                                                 False, False, True]


def test_fill_label(spark):
    raw = [None, " Europe ", "  ", "americas", NBSP + "Asia" + NBSP, ""]
    assert _apply(spark, fx.fill_label, raw) == ["Unknown", "Europe", "", "americas", "Asia", ""]


def test_missing_tokens(spark):
    raw = ["NA", "N/A", "n/a", "<NA>", "#N/A N/A", "NULL", "null", "None", "NaN", "-nan", "1.#QNAN", "",
           " NA", "Null", "x", None]
    assert _apply(spark, fx.null_missing_tokens, raw) == [None] * 12 + [" NA", "Null", "x", None]


@pytest.mark.parametrize("value,expected", [
    (0.125, 0.12), (1.015, 1.01), (0.545, 0.55), (2.675, 2.68), (-0.001, 0.0), (2.5, 2.5), (-1.005, -1.0),
])
def test_round_half_even(spark, value, expected):
    out = _apply(spark, fx.round_half_even, [value], "double")[0]
    assert out == expected
    assert str(out) != "-0.0"


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 2),), (None,)], "d date")
    rows = df.select(*[c.alias(n) for n, c in fx.calendar_columns("d").items()]).collect()
    assert [tuple(r) for r in rows] == [("2024-04", 2024, "Q2 2024"), (None, None, None)]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(fx.utc_date("t")).first()[0] == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = _apply(spark, fx.parse_date, ["2024-03-10", "2024-03-10 02:30:00", "2024-12-31 23:59:59"])
            assert got == [dt.date(2024, 3, 10), dt.date(2024, 3, 10), dt.date(2024, 12, 31)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_date_keeps_a_day_that_the_session_time_zone_skipped(spark):
    texts = spark.createDataFrame([("2011-12-30",), ("2011-12-30 10:00:00",)], "text string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    try:
        days = [r[0] for r in texts.select(fx.parse_date("text").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == ["2011-12-30"] * 2
