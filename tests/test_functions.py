"""Edge tables for money, dates, match keys and the simple return."""

import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassenbuch.functions import match_key, money_text_valid, parse_dotted_date, parse_money, simple_return_pct

MONEY = [
    ("1.234,56", "1234.56"), ("-1.000,00", "-1000.00"), ("7", "7.00"), (",5", "0.50"),
    ("12.34", "1234.00"), ("1,234.56", "1.23"), ("12,50 EUR", "12.50"), ("12,50-", "12.50"),
    ("1 234,56", "1.00"), ("1E3", "1000.00"), ("1,005", "1.01"), ("-1,005", "-1.01"),
    ("9.999.999,99", "9999999.99"), ("10.000.000,00", None),
]
INVALID_MONEY = ["+5,00", " 5,00", "abc", "-", "", None]


def test_money_values(spark):
    df = spark.createDataFrame(MONEY, "t string, want string")
    got = df.select("t", "want", parse_money("t").alias("v"), money_text_valid("t").alias("ok")).collect()
    for r in got:
        assert r.ok, r.t
        assert r.v == (Decimal(r.want) if r.want is not None else None), r.t


def test_invalid_money(spark):
    df = spark.createDataFrame([(t,) for t in INVALID_MONEY], "t string")
    for r in df.select("t", parse_money("t").alias("v"), money_text_valid("t").alias("ok")).collect():
        assert r.ok is False and r.v is None, r.t


def test_money_texts_cost_no_errors(spark):
    """Reading a plain number costs little more than checking it."""
    texts = spark.range(0, 200000, 1, 4).select(F.concat("id", F.lit(",25")).alias("t"))

    def seconds(value):
        took = []
        for _ in range(3):
            start = time.perf_counter()
            texts.agg(F.count(value)).collect()
            took.append(time.perf_counter() - start)
        return min(took)

    assert seconds(parse_money("t")) < 4 * seconds(money_text_valid("t")) + 0.2


DATES = [
    ("02.01.2024", "2024-01-02"), ("29.02.2024", "2024-02-29"), ("31.02.2024", None),
    ("2024-01-02", None), (None, None), ("1.2.2024", None), ("01.02.24", None),
    (" 02.01.2024", None), ("02.01.2024 ", None), ("02.01.2024\n", None),
]


def test_dates(spark):
    df = spark.createDataFrame(DATES, "t string, want string")
    for r in df.select("want", parse_dotted_date("t").cast("string").alias("d")).collect():
        assert r.d == r.want


def test_match_key_keeps_tabs_and_nbsp(spark):
    rows = [("Grüne Wärme eG",), ("Battery\tPark",), ("Battery Park",), (None,), ("A B  C",)]
    got = [r.k for r in spark.createDataFrame(rows, "t string").select(match_key("t").alias("k")).collect()]
    assert got == ["grünewärmeeg", "battery\tpark", "battery park", "", "abc"]


@pytest.mark.parametrize(
    "investment,repayment,want",
    [
        ("-1000.00", "62.50", "-93.75"),
        ("-10.00", "110.00", None),  # +1000 % is out of range
        ("0.00", "25.00", None),
        ("-500.00", "550.00", "10.00"),
        ("-3.00", "1.00", "-66.67"),
        ("-3.00", "2.00", "-33.33"),
        ("-8.00", "1.00", "-87.50"),
        ("-200.00", "2199.98", "999.99"),
        ("-200.00", "2199.99", None),  # 999.995 % rounds to 1000.00 %
        ("-200.00", "0.01", "-100.00"),  # -99.995 % rounds away from zero
        ("-0.03", "0.00", "-100.00"),
    ],
)
def test_simple_return(spark, investment, repayment, want):
    df = spark.createDataFrame([(investment, repayment)], "i string, r string").select(
        F.col("i").cast("decimal(19,2)").alias("i"), F.col("r").cast("decimal(19,3)").cast("decimal(19,2)").alias("r")
    )
    got = df.select(simple_return_pct(F.col("i"), F.col("r")).alias("p")).first().p
    assert got == (Decimal(want) if want is not None else None)
