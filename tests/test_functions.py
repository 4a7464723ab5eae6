"""Tests for the money, date and order column expressions."""

from decimal import Decimal
from fractions import Fraction
from math import trunc
from random import Random

from pyspark.sql.functions import col, lit

from martwright.functions.dates import (
    local_date,
    minutes_between,
    yearmonth,
    yearquarter,
)
from martwright.functions.money import (
    HIGH_PRECISION_MONEY,
    divide_toward_zero,
    prorate,
    safe_divide,
)
from martwright.functions.orders import has_partner_coupon, storefront
from tests.support.compare import rows


def test_divide_toward_zero_matches_truncated_exact_fractions(spark):
    rng = Random(1)
    cases = [
        (
            Decimal(rng.randint(-(10**digits), 10**digits)).scaleb(-4),
            rng.choice(divisors),
        )
        for digits in (1, 5, 17)
        for divisors in (range(1, 32), range(1, 10**12))
        for _ in range(100)
    ]
    df = spark.createDataFrame(cases, "amount decimal(18,4), divisor bigint")
    quotient = divide_toward_zero(col("amount"), col("divisor"), HIGH_PRECISION_MONEY)
    for amount, divisor, actual in df.select("*", quotient).collect():
        assert actual == Decimal(trunc(Fraction(amount) / divisor * 10_000)).scaleb(-4)


def test_proration(spark):
    cases = [
        ("100.00", 2, 3, "66.66"),
        ("-100.00", 2, 3, "-66.66"),
        ("100.00", 3, 3, "100.00"),
        ("100.00", 5, 0, "0.00"),
        ("100.00", 0, 0, "0.00"),
        ("100.00", -2, -2, "-200.00"),
        ("9999999999999999.99", 69_999, 70_000, "9999857142857142.84"),
    ]
    df = spark.createDataFrame(
        cases, "amount string, units int, all_units int, wanted string"
    )
    prorated = prorate(
        col("amount").cast("decimal(18,2)"), col("units"), col("all_units")
    )
    assert rows(df.withColumn("wanted", prorated)) == sorted(cases)


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert rows(spark.range(3).select(safe_divide(lit(1), "id"))) == [
        (None,),
        (0.5,),
        (1.0,),
    ]


def test_local_date_rolls_over_at_2100_utc(spark):
    df = spark.createDataFrame(
        [("2021-12-31 20:59:59",), ("2021-12-31 21:00:00",)], ["at"]
    )
    dates_df = df.select(col("at").cast("timestamp_ntz")).select(
        local_date("at").alias("day")
    )
    assert rows(dates_df.select("day", yearmonth("day"), yearquarter("day"))) == [
        ("2021-12-31", "202112", "2021Q4"),
        ("2022-01-01", "202201", "2022Q1"),
    ]


def test_minutes_between_truncates_and_ignores_session_dst(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2021-03-14 01:00:30' AS a, timestamp_ntz'2021-03-14 04:00:29' AS b"
    )
    assert rows(df.select(minutes_between("a", "b"))) == [(179,)]


def test_storefront_trims_only_spaces(spark):
    df = spark.createDataFrame([("  a b ",), ("a\t ",)], ["store_name"])
    assert rows(df.select(storefront())) == [("a\t",), ("a b",)]


def test_partner_coupon_match_ignores_case_and_accepts_cyrillic_homoglyph(spark):
    partner_codes = ["GFC10", "xg4cx", "Get4You", "GFС", "g4с"]
    codes = [(code,) for code in [*partner_codes, "g 4c", "get", "", None]]
    matched_df = spark.createDataFrame(codes, ["coupon_code"]).where(
        has_partner_coupon()
    )
    assert rows(matched_df) == [(code,) for code in sorted(partner_codes)]
