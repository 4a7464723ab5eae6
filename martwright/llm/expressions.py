"""Array expressions that scale to very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
)

_SUMS_PER_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Every append copies the accumulated array, so the sums are computed and appended in blocks.
    """

    def last_or_zero(sums: Column) -> Column:
        return coalesce(try_element_at(sums, lit(-1)), lit(0))

    def append_block_sums(acc: Column, block: Column) -> Column:
        sums = aggregate(
            block,
            array(last_or_zero(acc)),
            lambda s, v: array_append(s, last_or_zero(s) + v),
        )
        return concat(acc, F.slice(sums, 2, _SUMS_PER_BLOCK))

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(1), size(arr) + 1, lit(_SUMS_PER_BLOCK)),
            array().cast("array<int>"),
            lambda acc, start: append_block_sums(
                acc, F.slice(arr, start, _SUMS_PER_BLOCK)
            ),
        ),
    )
