"""Readers for numbers, times and dates held as text."""

from datetime import date, datetime

import pytest

from fleetlake.functions.text import date_from_text, number_from_text, timestamp_from_text, weekend_flag

NUMBERS = [
    ("12.5", 12.5), (" 19.99", 19.99), ("1e3", 1000.0), ("-1", -1.0), ("+5", 5.0), (".5", 0.5),
    ("0.005", 0.005), ("abc", None), ("1,250.00", None), ("$25.00", None), ("12,5", None),
    ("", None), ("1.5d", None), ("0x1p3", None), ("inf", None), (None, None),
]


@pytest.mark.parametrize("text,expected", NUMBERS)
def test_number_from_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(number_from_text("s")).first()[0]
    assert got == expected


def test_nan_and_infinity_read_as_numbers(spark):
    row = spark.createDataFrame([("NaN", "Infinity", "-Infinity")], "a string, b string, c string") \
        .select(number_from_text("a"), number_from_text("b"), number_from_text("c")).first()
    assert row[0] != row[0]
    assert row[1] == float("inf") and row[2] == float("-inf")


TIMES = [
    ("2024-01-05", datetime(2024, 1, 5)),
    ("2024-01-05 10:00:00", datetime(2024, 1, 5, 10)),
    ("2024-01-05T10:00:00", datetime(2024, 1, 5, 10)),
    (" 2024-01-05 10:00:00.250 ", datetime(2024, 1, 5, 10, 0, 0, 250000)),
    ("2024-02-30 10:00:00", None), ("2024-13-45", None), ("2024-01-05 24:00:00", None),
    ("06/01/2024", None), ("mañana", None), ("", None), ("2024-01-05 10:00", None),
]


@pytest.mark.parametrize("text,expected", TIMES)
def test_timestamp_from_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(timestamp_from_text("s")).first()[0]
    assert got == expected


DATES = [
    ("2024-01-05", date(2024, 1, 5)), ("2024-01-06 23:59:59", date(2024, 1, 6)),
    ("2024-01-07Tgarbage", date(2024, 1, 7)), (" 2024-01-07", date(2024, 1, 7)),
    ("07/01/2024", None), ("2024-13-45", None), ("2024-01-0712", None), ("", None), (None, None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_date_from_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(date_from_text("s")).first()[0]
    assert got == expected


def test_weekend_flag(spark):
    rows = [("2024-01-05",), ("2024-01-06",), ("2024-01-07",), (None,), ("07/01/2024",)]
    got = [r[0] for r in spark.createDataFrame(rows, "fecha string")
           .select(weekend_flag(date_from_text("fecha"))).collect()]
    assert got == [False, True, True, None, None]
