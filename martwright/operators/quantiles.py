"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.operators.running import (
    add_running_measures_by_slice,
    add_running_measures,
    sum_before,
    sum_of_all,
)


def histogram_quantiles(
    histogram: DataFrame,
    key: Sequence[str],
    quantiles: Mapping[str, Fraction],
    *extra_aggs: Column,
    bounded_values: bool = False,
) -> DataFrame:
    """Return, per key, the value at rank ceil(q * n) for each quantile q, plus `extra_aggs`.

    `histogram` has a `count` per key and `value`. If the values come from a bounded range, any
    number of keys is supported. Otherwise key cardinality must be low, and each key is scanned
    in slices.
    """
    count = col("count")
    measures = {"_before": sum_before(count), "_all": sum_of_all(count)}
    if bounded_values:
        cumulative = add_running_measures(
            histogram, key, ["value"], measures, hot_keys=None
        )
    else:
        cumulative = add_running_measures_by_slice(histogram, key, ["value"], measures)

    def quantile_value(q: Fraction) -> Column:
        reaches_rank = (col("_before") + count) * q.denominator >= col(
            "_all"
        ) * q.numerator
        return F.min(when(reaches_rank, col("value")))

    return cumulative.groupBy(*key).agg(
        *(quantile_value(q).alias(name) for name, q in quantiles.items()), *extra_aggs
    )
