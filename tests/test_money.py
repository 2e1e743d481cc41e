"""Money text parsing and formatting."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotline.functions.money import format_money, is_canonical_money, money_parsed, parse_money

CASES = [
    ("$25.99", "25.99", "$25.99"),
    ("$1,234.50", "1234.5", "$1,234.50"),
    ("-$5.00", "-5", "-$5.00"),
    ("($5.00)", "5", "$5.00"),
    ("5.", "5", "$5.00"),
    ("1.2.3", "1.2", "$1.20"),
    ("12-34", "12", "$12.00"),
    ("1e3", "13", "$13.00"),
    ("1.234,56", "1.23456", "$1.23"),
    ("-.5", "-0.5", "-$0.50"),
    ("0.125", "0.125", "$0.13"),
    ("USD 12.00", "12", "$12.00"),
    (" $5.00 ", "5", "$5.00"),
    (None, "0", "$0.00"),
    ("", "0", "$0.00"),
    ("abc", "0", "$0.00"),
    ("-", "0", "$0.00"),
    (".", "0", "$0.00"),
    ("--5", "0", "$0.00"),
    ("$", "0", "$0.00"),
    ("-0.001", "-0.001", "$0.00"),
    ("-0.005", "-0.005", "-$0.01"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    rows = df.select("i", parse_money(F.col("text")).alias("v"),
                     format_money(parse_money(F.col("text"))).alias("f"),
                     money_parsed(F.col("text")).alias("p")).orderBy("i").collect()
    return rows


def test_values(parsed):
    for row, (text, value, _) in zip(parsed, CASES):
        assert row.v == Decimal(value), text


def test_formatted(parsed):
    for row, (text, _, formatted) in zip(parsed, CASES):
        assert row.f == formatted, text


def test_fallback_flag(parsed):
    for row, (text, value, _) in zip(parsed, CASES):
        if text in (None, "", "abc", "-", ".", "--5", "$"):
            assert row.p is False
        else:
            assert row.p is True, text


def test_numeric_input_skips_cleaning(spark):
    df = spark.createDataFrame([(1.0e7,)], "x double")
    assert df.select(parse_money(F.col("x"), value_is_numeric=True)).first()[0] == Decimal("10000000")


def test_canonical(spark):
    texts = ["$1,234.50", "$234.50", "-$5.00", "$1234.50", "$1,234.5", "1,234.50", " $5.00", None]
    expected = [True, True, True, False, False, False, False, False]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_canonical_money(F.col("t"))).collect()] == expected
