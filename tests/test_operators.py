"""Tests for version deduplication, rule matching, calendars, schema enforcement and row diffs."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martwright.operators.calendar import describe_days
from martwright.operators.conform import (
    MissingColumnsError,
    conform_to_schema,
    reject_nulls,
)
from martwright.operators.diff import diff_rows
from martwright.operators.rules import Rule, RuleList
from martwright.operators.versions import get_latest_versions
from martwright.sources import Sources
from tests.support.compare import rows
from tests.support.settings import overridden


def test_get_latest_versions_keeps_one_whole_row_per_key(spark):
    versions_df = spark.createDataFrame(
        [
            ("late", 2, 1, "newer"),
            ("late", 1, 2, "older, loaded later"),
            ("tie", 1, 3, "first load"),
            ("tie", 1, 4, None),
            ("tie", 1, 4, None),
        ],
        "key string, version_at int, row_id int, value string",
    )
    latest_df = get_latest_versions(versions_df, ["key"])
    assert rows(latest_df, "key", "value") == [("late", "newer"), ("tie", None)]
    assert rows(get_latest_versions(latest_df, ["key"])) == rows(latest_df)


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        ("a / cpc", ["a / cpc"], ["a / CPC", "a / cpc ", "ba / cpc"]),
        ("% / cpc", [" / cpc", "a\nb / cpc"], ["a / cpc2"]),
        ("a_b", ["a-b", "a_b", "a🙂b"], ["ab", "a--b"]),
        ("a.% / x", ["a. / x", "a.ru / x"], ["aXru / x"]),
        ("ab%ba", ["abba"], ["aba"]),
        ("_%", ["a"], [""]),
        ("a\\%", ["a\\b"], ["a%"]),
    ],
)
def test_pattern_requires_full_match(spark, pattern, matching, others):
    df = spark.createDataFrame(
        [(value,) for value in [*matching, *others, None]], ["value"]
    )
    matched_df = df.where(Rule(1, pattern, "label").matches(col("value")))
    assert rows(matched_df) == [(value,) for value in matching]


def evaluate_rules(rules, value):
    return rules.label(value, "rest"), rules.winner(value), rules.matches(value)


def test_lowest_matching_rule_id_takes_precedence(spark):
    rule_rows = [(2, "a%", "wide"), (1, "ab", "narrow"), (3, "ac", "hidden")]
    rules = RuleList.from_table(
        spark.createDataFrame(rule_rows, ["rule_id", "pattern", "label"])
    )
    df = spark.createDataFrame([("ab",), ("ac",), ("b",), (None,)], ["value"])
    assert rows(df.select("value", *evaluate_rules(rules, col("value")))) == [
        (None, "rest", None, []),
        ("ab", "narrow", 1, [1, 2]),
        ("ac", "wide", 2, [2, 3]),
        ("b", "rest", None, []),
    ]


def test_empty_rule_list_returns_default_label(spark):
    assert rows(spark.range(1).select(*evaluate_rules(RuleList(()), lit("a")))) == [
        ("rest", None, [])
    ]


def test_lowest_rule_id_takes_precedence_in_large_rule_list(spark):
    rules_df = spark.range(5_200).selectExpr(
        "id rule_id", "string(id % 5100) pattern", "'a' label"
    )
    df = spark.createDataFrame([("7",), ("5099",), ("none",)], ["value"])
    rule_ids_df = df.select(RuleList.from_table(rules_df).winner(col("value")))
    assert rows(rule_ids_df) == [(None,), (7,), (5099,)]


def test_describe_days_matches_sample_calendar(spark, sample):
    calendar_df = Sources.from_folder(spark, sample).stored("calendar_days")
    assert rows(
        describe_days(calendar_df.select("date")), *calendar_df.columns
    ) == rows(calendar_df)


def test_conform_to_schema_resolves_columns_by_name(spark):
    df = spark.createDataFrame([(1, "extra", 2)], "b int, c string, a int")
    conformed_df = conform_to_schema(df, StructType.fromDDL("a decimal(5,2), b string"))
    assert conformed_df.dtypes == [("a", "decimal(5,2)"), ("b", "string")]
    assert rows(conformed_df) == [("2.00", "1")]


def test_conform_to_schema_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="a, b"):
        conform_to_schema(spark.range(1), StructType.fromDDL("id bigint, a int, b int"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_to_schema_raises_on_decimal_overflow(spark, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.createDataFrame([(Decimal("1000.00"),)], "a decimal(10,2)")
        with pytest.raises(PySparkException, match="OUT_OF_RANGE"):
            conform_to_schema(df, StructType.fromDDL("a decimal(5,2)")).collect()


def test_reject_nulls_raises_on_null_in_required_column(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    assert rows(reject_nulls(df, ["a"])) == [(1, None)]
    with pytest.raises(PySparkException, match="b must not be null"):
        reject_nulls(df, ["a", "b"]).collect()


def test_diff_rows_distinguishes_null_from_empty_string(spark):
    schema = "key int, b string, a string"
    old_df = spark.createDataFrame(
        [(1, None, "x"), (2, None, "x"), (3, None, None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, None, "x"), (2, "", "y"), (4, None, None)], schema
    )
    assert rows(
        diff_rows(old_df, new_df, ["key"]), "key", "change", "changed_columns"
    ) == [
        (2, "changed", "a,b"),
        (3, "removed", None),
        (4, "added", None),
    ]
