"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType, LongType

MONEY = DecimalType(18, 2)
HIGH_PRECISION_MONEY = DecimalType(18, 4)
COUNT = LongType()


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, result_type: DataType = MONEY) -> Column:
    """Sum a group and cast to `result_type`, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(value)).cast(result_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def divide_toward_zero(
    amount: Column, divisor: Column, result_type: DecimalType = MONEY
) -> Column:
    """Divide a decimal by an integer and truncate to the scale of `result_type`.

    A plain cast would round to the nearest value, so the shares could sum to more than the amount.
    """
    quantum = lit(Decimal(1).scaleb(-result_type.scale))
    unscaled_amount = (amount * 10**result_type.scale).try_cast("bigint")
    # Fall back to the much slower decimal division only for amounts that overflow 64 bits.
    return coalesce(
        (call_function("div", unscaled_amount, divisor) * quantum).cast(result_type),
        ((amount - amount % (quantum * divisor)) / divisor).cast(result_type),
    )


def prorate(amount: Column, units: Column, total_units: Column) -> Column:
    """Prorate `amount` by `units` out of `total_units`, truncated to cents.

    Returns 0 when `total_units` is 0. A negative `total_units` is treated as 1.
    """
    share = divide_toward_zero(amount * units, greatest(total_units, lit(1)))
    return when(total_units == 0, lit(0).cast(MONEY)).otherwise(share)


def allocate_by_weight(
    amount: Column,
    preceding_weight: Column,
    weight: Column,
    total_weight: Column,
    result_type: DecimalType = MONEY,
) -> Column:
    """Return a row's share of `amount`, given its integer `weight` and that of all preceding rows.

    Truncates the running totals rather than the shares, so the shares sum exactly to the amount.
    """
    running_total = divide_toward_zero(
        amount * (preceding_weight + weight), total_weight, result_type
    )
    return (
        running_total
        - divide_toward_zero(amount * preceding_weight, total_weight, result_type)
    ).cast(result_type)
