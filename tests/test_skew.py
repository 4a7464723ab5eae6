"""Operators for hot keys must give what the plain ones give, and must really spread the work."""

from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from martwright.operators.quantiles import histogram_quantiles
from martwright.operators.running import (
    first_before,
    lead_value,
    last_before,
    max_before,
    add_running_measures,
    sum_before,
    sum_of_all,
)
from martwright.operators.sizing import broadcast_if_small
from martwright.operators.skew import (
    SPLITS_PER_THRESHOLD,
    find_hot_keys,
    lookup_join,
    salted_join,
    skew_safe_join,
)
from martwright.settings import SMALL_TABLE_BYTES
from martwright.storage import materialize
from tests.support.compare import sort_rows, rows
from tests.support.settings import overridden

JOIN_TYPES = ["inner", "left", "right", "left_semi", "left_anti"]


@pytest.fixture(scope="module")
def events():
    dice = Random(1)
    keys = (dice.choice(("hot", None, f"key {dice.randrange(60)}")) for _ in range(450))
    return [
        (key, at, dice.choice((None, dice.randint(-9, 99))))
        for at, key in enumerate(keys)
    ]


@pytest.fixture
def many(spark, events):
    return spark.createDataFrame(events, "key string, at int, value int")


@pytest.fixture
def few(spark):
    keys = ["hot", "hot", "key 1", "key 2", "unmatched", None]
    return spark.createDataFrame(list(enumerate(keys)), "partner int, key string")


def test_only_keys_above_the_threshold_are_hot(many, large_scale):
    assert rows(find_hot_keys(many, ["key"]), "key") == [(None,), ("hot",)]
    assert find_hot_keys(many, ["at"]) is None


def test_a_sample_finds_the_key_that_holds_a_third(spark):
    frame = spark.range(3_000_000).select(
        F.when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    [(key, ways)] = rows(find_hot_keys(frame.toDF("key"), ["key"]))
    assert key == 0
    assert 8 <= ways / SPLITS_PER_THRESHOLD <= 12


@pytest.mark.parametrize(("tasks", "is_hot"), [("2", False), ("200", True)])
def test_a_key_is_hot_only_if_it_would_unbalance_the_tasks(spark, tasks, is_hot):
    with overridden(spark, {"spark.sql.shuffle.partitions": tasks}):
        frame = spark.range(3_000_000).select(greatest("id", lit(200_000)).alias("key"))
        assert (find_hot_keys(frame, ["key"]) is not None) == is_hot


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_a_salted_join_equals_the_plain_one(many, few, large_scale, how):
    assert rows(skew_safe_join(many, few, ["key"], how)) == rows(
        many.join(few, "key", how)
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_a_salted_join_is_right_for_any_list_of_hot_keys(
    spark, many, few, large_scale, how
):
    keys = ["hot", "key 1", "unmatched", "nowhere", None]
    listed = spark.createDataFrame([(key, 7) for key in keys], "key string, _ways int")
    joined = salted_join(many, few, ["key"], how, listed, ["at"])
    assert rows(joined) == rows(many.join(few, "key", how))


def test_exact_copies_of_one_row_are_joined_in_many_tasks(spark, few, large_scale):
    copies = spark.range(600, numPartitions=16).select(lit("hot").alias("key"))
    joined = skew_safe_join(copies, few, ["key"])
    per_task = [
        count for _, count in rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(per_task) <= sum(per_task) / 2


def test_running_values_equal_a_plain_scan(many, events, any_scale):
    value = col("value")
    kinds = (sum_before, sum_of_all, max_before, first_before, last_before)
    measures = {
        **{kind.__name__: kind(value) for kind in kinds},
        "next": lead_value(col("at")),
    }
    found = add_running_measures(
        many, ["key"], ["at"], measures, find_hot_keys(many, ["key"])
    )

    def expected(key, at, own):
        known = [(when, v) for k, when, v in events if k == key and v is not None]
        before = [v for when, v in known if when < at]
        ends = (max(before), before[0], before[-1]) if before else (None, None, None)
        later = min(
            (when for k, when, _ in events if k == key and when > at), default=None
        )
        return (
            key,
            at,
            own,
            sum(before),
            sum(v for _, v in known) if known else None,
            *ends,
            later,
        )

    assert rows(found) == sort_rows(expected(*event) for event in events)


@pytest.mark.parametrize("bounded_values", [True, False])
def test_quantiles_are_values_at_exact_positions(
    many, events, large_scale, bounded_values
):
    shares = {"low": Fraction(1, 5), "median": Fraction(1, 2), "top": Fraction(1)}
    histogram = many.dropna(subset="value").groupBy("key", "value").count()
    found = histogram_quantiles(
        histogram, ["key"], shares, bounded_values=bounded_values
    )

    def expected(key):
        values = sorted(
            value for k, _, value in events if k == key and value is not None
        )
        return key, *(
            values[ceil(share * len(values)) - 1] for share in shares.values()
        )

    keys = {key for key, _, value in events if value is not None}
    assert rows(found) == sort_rows(map(expected, keys))


def test_a_lookup_join_equals_the_plain_one(many, few, any_scale):
    joined = lookup_join(many, materialize(few), ["key"], "left")
    assert rows(joined) == rows(many.join(few, "key", "left"))


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000000", True), ("100", False)])
def test_only_a_small_lookup_is_broadcast(
    spark, large_scale, capsys, limit, is_broadcast
):
    with overridden(spark, {SMALL_TABLE_BYTES.name: limit}):
        spark.range(10**6).join(broadcast_if_small(spark.range(1_000)), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
