"""Build the calendar table and use it as a role-playing date dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_sub,
    dayofmonth,
    element_at,
    format_string,
    last_day,
    lit,
    month,
    weekday,
    weekofyear,
    when,
    year,
)

from martwright.functions.dates import month_start, yearmonth, yearquarter
from martwright.functions.money import HIGH_PRECISION_MONEY, divide_toward_zero

CALENDAR_LABELS = (
    "week_from_to",
    "yearweek",
    "yearmonth",
    "yearquarter",
    "month_year",
    "year",
)

# Month names as displayed in the dashboards.
MONTH_NAMES = tuple(
    "январь февраль март апрель май июнь июль август сентябрь октябрь ноябрь декабрь".split()
)


def describe_days(
    days: DataFrame, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Derive all calendar columns from the `date` column, using ISO weeks."""
    monday = date_sub("date", weekday("date"))
    week_year = year(date_add(monday, 3))
    month_name = element_at(lit(list(month_names)), month("date"))
    return days.withColumns(
        {
            "week_from_to": concat_ws(" - ", monday, date_add(monday, 6)),
            "yearweek": format_string("%04d%02d", week_year, weekofyear("date")),
            "yearmonth": yearmonth("date"),
            "yearquarter": yearquarter("date"),
            "month_year": concat_ws(" ", month_name, year("date")),
            "year": year("date").cast("string"),
            "days_in_month": dayofmonth(last_day("date")),
        }
    )


def with_calendar_labels(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str,
    prefix: str,
    labels: Sequence[str] = CALENDAR_LABELS,
    fill_value: str | None = None,
) -> DataFrame:
    """Add `<prefix><label>` columns for `date_col`, using `fill_value` for unmatched dates."""
    label_cols = [prefix + label for label in labels]
    date_lookup = calendar.select("date", *labels).toDF(date_col, *label_cols)
    joined_df = df.join(date_lookup, date_col, "left")
    return joined_df if fill_value is None else joined_df.fillna(fill_value, label_cols)


def spread_over_days(
    monthly_df: DataFrame, calendar: DataFrame, amount_col: str, run_date: date
) -> DataFrame:
    """Expand each `yearmonth` row into one row per `date` in that month before `run_date`.

    `amount_col` is split evenly across the days and truncated to four decimal places. The current
    month's amount is divided by the number of elapsed days.
    """
    is_current_month = month_start("date") == lit(run_date.replace(day=1))
    num_days = when(is_current_month, max(run_date.day - 1, 1)).otherwise(
        col("days_in_month")
    )
    days = calendar.where(col("date") < lit(run_date)).select(
        "yearmonth", "date", num_days.alias("_parts")
    )
    return (
        monthly_df.join(days, "yearmonth")
        .withColumn(
            amount_col,
            divide_toward_zero(col(amount_col), col("_parts"), HIGH_PRECISION_MONEY),
        )
        .drop("_parts")
    )
