"""Column rules: trimming, casing, lenient parsing and exact ratios."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions import (
    blank_to_null, is_blank, parse_day, parse_percent, parse_price, parse_quantity, round_ratio,
    sentence_case,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_blanks(spark):
    assert one_col(spark, [None, "", "   ", " a ", "\t"], is_blank) == [True, True, True, False, False]
    assert one_col(spark, [None, "", "  ", " x y ", "a\t"], blank_to_null) == [None, None, None, "x y", "a\t"]


def test_sentence_case_only_first_character(spark):
    got = one_col(spark, [" aNA-maría ", "NEW YORK", "o'BRIEN", "", None, "é"], sentence_case)
    assert got == ["Ana-maría", "New york", "O'brien", None, None, "É"]


@pytest.mark.parametrize("text, expected", [
    ("2023-1-5", datetime.date(2023, 1, 5)),
    ("2023-01-05 10:00:00", datetime.date(2023, 1, 5)),
    ("2023-01-05T10:00", datetime.date(2023, 1, 5)),
    (" 2024-02-29 ", datetime.date(2024, 2, 29)),
    ("2023-02-30", None), ("05/01/2023", None), ("2023", None), ("", None), (None, None),
    ("n/a", None), ("24-05-06", None), ("0000-00-00", None), ("0000-01-01", None),
    ("2023-13-01", None), ("2023-01-05x", None), ("2023-01-05\t", None), ("2023-01-05\n", None),
])
def test_parse_day(spark, text, expected):
    assert one_col(spark, [text], parse_day) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("15%", "15.00"), ("12,5", "12.50"), ("-5", "-5.00"), ("150", "150.00"), ("12.345", "12.35"),
    ("-12.345", "-12.35"), (" 20 ", "20.00"), ("5.00", "5.00"), ("999.99", "999.99"),
    ("abc", "0.00"), (".5", "0.00"), ("+5", "0.00"), ("1000", "0.00"), ("", "0.00"), (None, "0.00"),
    ("999.995", "0.00"), ("5.", "0.00"), ("5\n", "0.00"),
])
def test_parse_percent(spark, text, expected):
    assert one_col(spark, [text], parse_percent) == [Decimal(expected)]


@pytest.mark.parametrize("text, expected", [
    ("2", 2), ("2.0", 2), (" 2 ", 2), ("2.7", 2), ("1.5", 1), ("+3", 3), ("-1", -1), ("0", 0),
    ("3x", 0), ("two", 0), ("", 0), (None, 0), ("10000", 10000), ("99999999999", 0), ("2.", 0),
])
def test_parse_quantity(spark, text, expected):
    assert one_col(spark, [text], parse_quantity) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("28.5", "28.50"), ("28.50", "28.50"), ("28", "28.00"), (" 28.50 ", "28.50"), ("-4", "-4.00"),
    ("28,50", "0.00"), ("$28.50", "0.00"), ("", "0.00"), (None, "0.00"), ("1.005", "1.01"),
    ("99999999.995", "0.00"), ("+5", "0.00"),
])
def test_parse_price(spark, text, expected):
    assert one_col(spark, [text], parse_price) == [Decimal(expected)]


@pytest.mark.parametrize("num, den, expected", [
    ("49999.99", 10000000, "0.00"), ("0.05", 10, "0.01"), ("-0.05", 10, "-0.01"), ("0.04", 10, "0.00"),
    ("833.47", 5, "166.69"), ("840.02", 6, "140.00"), ("1145.11", 6, "190.85"), ("1", 0, None),
    ("10", 3, "3.33"), ("20", 3, "6.67"),
])
def test_round_ratio_rounds_once_half_away_from_zero(spark, num, den, expected):
    df = spark.createDataFrame([(Decimal(num), den)], "n decimal(18,2), d long")
    got = df.select(round_ratio(F.col("n"), F.col("d"))).first()[0]
    assert got == (None if expected is None else Decimal(expected))
