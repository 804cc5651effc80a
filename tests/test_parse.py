"""Text cleaning and parsing of the raw feed formats, including malformed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roastline.functions.dates import add_months, as_timestamp
from roastline.functions.parse import (
    card_expiry, card_number, month_label, packaging_parts, plain_int, price, rounded_int, timestamp_from_text,
)
from roastline.functions.text import clean, trimmed


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_blank_is_null_and_inner_spaces_kept(spark):
    got = _one_column(spark, ["  ", "", "ab  ", " a b ", None, "Q Q77433Q270983 "], clean)
    assert got == [None, None, "ab", " a b", None, "Q Q77433Q270983"]
    assert _one_column(spark, ["  x  ", "   "], trimmed) == ["x", None]


def test_timestamps_tolerate_spaces_one_digit_hours_and_lower_case(spark):
    df = spark.createDataFrame([
        ("2021  /  01  /  15", "8:23:03 pm"),
        ("2021/02/02", "07:16:39 PM"),
        ("2021 / 1 / 5", None),
        ("2024 / 01 / 01", "12:00:00 AM"),
        ("2024 / 01 / 01", "12:30:00 PM"),
        ("2021/13/45", "01:00:00 AM"),
        ("2021/02/30", None),
        ("garbage", "x"),
        ("2021/02/02", "13:00:00 PM"),
        ("2021/02/02", "nonsense"),
        (None, "01:00:00 AM"),
    ], "d string, t string")
    got = [r[0] for r in df.select(timestamp_from_text("d", "t")).collect()]
    assert got == [
        dt.datetime(2021, 1, 15, 20, 23, 3), dt.datetime(2021, 2, 2, 19, 16, 39), dt.datetime(2021, 1, 5),
        dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 12, 30), None, None, None, None, None, None,
    ]


def test_prices_keep_text_before_first_blank(spark):
    got = _one_column(spark, ["12.50 EUR", "4.77", "n/a", "on request", "1.5", "12.505 EUR", None], price)
    assert got == [Decimal("12.50"), Decimal("4.77"), None, None, Decimal("1.50"), None, None]


def test_quantities_round_half_up(spark):
    assert _one_column(spark, ["1", "1.5", "2.5", "100", "abc", "0.4"], rounded_int) == [1, 2, 3, 100, None, 0]


def test_plain_integers_reject_words_and_fractions(spark):
    assert _one_column(spark, ["7", "-1", "lots", "1.5", "626306347"], plain_int) == [7, -1, None, None, 626306347]


def test_card_number_is_twenty_digit_decimal(spark):
    got = _one_column(spark, ["4000000000000178", "12345678901234567890", "12a"], card_number)
    assert got == [Decimal("4000000000000178"), Decimal("12345678901234567890"), None]


def test_card_expiry_is_first_of_month_in_twenty_first_century(spark):
    got = _one_column(spark, ["07/27", "13/27", "7/27", None], card_expiry)
    assert got == [dt.datetime(2027, 7, 1), None, None, None]


def test_packaging_unit_is_everything_after_second_blank(spark):
    df = spark.createDataFrame([("box 25 fl oz",), ("tin 400 g",), ("bag 1",), ("sack",)], "p string")
    t, a, u = packaging_parts(F.col("p"))
    assert [tuple(r) for r in df.select(t, a, u).collect()] == [
        ("box", 25, "fl oz"), ("tin", 400, "g"), ("bag", 1, None), ("sack", None, None)]


def test_month_label_is_calendar_month(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 23, 59, 59),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(month_label("t")).collect()] == ["2020-12", None]


def test_add_months_keeps_time_and_month_ends():
    assert add_months(as_timestamp("2024-07-01 12:00:00"), -12) == dt.datetime(2023, 7, 1, 12, 0)
    assert add_months(as_timestamp("2001-02-28 00:00:00"), -12) == dt.datetime(2000, 2, 29)
    assert add_months(as_timestamp("2024-03-31 08:00:00"), -1) == dt.datetime(2024, 2, 29, 8, 0)
    assert add_months(as_timestamp("2024-01-30"), 1) == dt.datetime(2024, 2, 29)
