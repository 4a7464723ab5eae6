"""Date and period expressions. None of them depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    lpad,
    make_dt_interval,
    month,
    quarter,
    to_date,
    trunc,
    year,
)

from martwright.settings import UTC_OFFSET_HOURS


def moment(value: date) -> Column:
    """Convert a date (at midnight) or naive datetime to a literal that allows filter pushdown."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval of a fixed number of hours."""
    return make_dt_interval(hours=lit(hours))


def local_date(timestamp_col: str, utc_offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Convert a UTC timestamp to the warehouse's local date."""
    return (col(timestamp_col) + hours_interval(utc_offset_hours)).cast("date")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole minutes between two timestamps."""
    minute = make_dt_interval(mins=lit(1))
    return call_function("div", col(end_col) - col(start_col), minute)


def yearmonth(date_col: Column | str) -> Column:
    """Format a date or timestamp as year and month, e.g. '202203'."""
    return lpad((year(date_col) * 100 + month(date_col)).cast("string"), 6, "0")


def yearquarter(date_col: Column | str) -> Column:
    """Format a date or timestamp as year and quarter, e.g. '2022Q1'."""
    return concat(
        year(date_col).cast("string"), lit("Q"), quarter(date_col).cast("string")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")
