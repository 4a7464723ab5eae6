"""Detect and fill missing dates in the manually maintained calendar table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    last_day,
    lit,
    sequence,
    to_date,
)

from martwright.functions.dates import local_date, month_start
from martwright.operators.calendar import describe_days
from martwright.operators.unions import union_by_name
from martwright.plans.lines import get_stored_lines
from martwright.sources import TABLES, Source, Sources, open_sources
from martwright.storage import materialize


def missing_calendar_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return calendar rows, ready to append, for source dates missing from the calendar.

    Missing dates leave the marts' labels empty. `mentions` counts the references to each date in
    stored rows, which distinguishes an outdated calendar from an outlier in 1970 or 2099.
    Commissions are spread over a whole month, so each one references every day of its possible
    booking months.
    """
    sources = open_sources(spark, source)

    def explode_dates(df: DataFrame, *date_cols: Column | str) -> DataFrame:
        return df.select(explode(array(*date_cols)).alias("date"))

    referenced_dates = union_by_name(
        explode_dates(
            sources.stored("shop_orders"), to_date("created_at"), "delivery_date"
        ),
        explode_dates(sources.stored("order_items"), local_date("created_at")),
        explode_dates(get_stored_lines(sources), local_date("created_at")),
        explode_dates(sources.stored("web_sessions"), "date"),
        explode_dates(sources.stored("ad_costs"), "date"),
    )
    booking_months = array_distinct(
        array(month_start("created_at"), month_start("updated_at"))
    )
    commission_dates = (
        sources.stored("affiliate_commissions")
        .select(explode(booking_months).alias("month"))
        .groupBy("month")
        .count()
        .withColumn("date", explode(sequence("month", last_day("month"))))
    )
    missing_dates = (
        union_by_name(
            referenced_dates.dropna().withColumn("count", lit(1)), commission_dates
        )
        .groupBy("date")
        .agg(F.sum("count").alias("mentions"))
        .join(sources.lookup("calendar_days"), "date", "left_anti")
    )
    return describe_days(missing_dates).select(
        *TABLES["calendar_days"].schema.names, "mentions"
    )


def with_complete_calendar(spark: SparkSession, source: Source) -> Sources:
    """Return the sources with the calendar extended to cover every date the marts look up."""
    sources = open_sources(spark, source)
    missing_days = missing_calendar_days(spark, sources).drop("mentions")
    calendar = materialize(sources.stored("calendar_days").unionByName(missing_days))
    return sources.replacing({"calendar_days": calendar})
