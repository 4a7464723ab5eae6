"""Source feed health checks: duplicates, late-arriving rows, freshness and missing days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    to_date,
    when,
)

from martwright.functions.money import COUNT, MONEY, zero_if_null, safe_divide, total
from martwright.operators.running import max_before, add_running_measures
from martwright.operators.skew import find_hot_keys, repartition_unless_skewed
from martwright.operators.unions import union_by_name
from martwright.operators.versions import get_latest_versions
from martwright.sources import TABLES, Source, open_sources


def load_statistics(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return a single row of load statistics for a versioned table.

    A row is late if a newer version of its record was loaded before it. A record is tied
    if its current row is determined only by the load sequence number (`row_id`).
    """
    version_at = col("version_at")
    prior_max_version = col("newest_before")
    hot_keys = find_hot_keys(df, key_columns)
    loads_df = (
        repartition_unless_skewed(df, key_columns, hot_keys)
        .groupBy(*key_columns, "row_id", "version_at")
        .agg(count("*").alias("copies"))
    )
    running_measures = {"newest_before": max_before(version_at)}
    record_stats_df = (
        add_running_measures(
            loads_df, key_columns, ["row_id"], running_measures, hot_keys
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("copies").alias("stored"),
            count("*").alias("loads"),
            count_if(version_at < prior_max_version).alias("late"),
            F.max(when(version_at == prior_max_version, version_at)).alias("last_tie"),
            F.max(version_at).alias("newest"),
        )
    )
    return record_stats_df.agg(
        total("stored", COUNT).alias("stored_rows"),
        count("*").alias("records"),
        total(col("stored") - col("loads"), COUNT).alias("repeated_rows"),
        total(col("loads") - 1, COUNT).alias("superseded_rows"),
        count_if(col("last_tie") == col("newest")).alias("tied_records"),
        total("late", COUNT).alias("late_rows"),
        F.max("newest").alias("newest_version_at"),
    )


def source_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicates, superseded rows, ties, late rows and freshness per versioned source."""
    sources = open_sources(spark, source)
    return union_by_name(
        *(
            load_statistics(sources.stored(name), table.key).select(
                lit(name).alias("table_name"), "*"
            )
            for name, table in TABLES.items()
            if table.key
        )
    )


def feed_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return missing date ranges between delivered dates in each store's session and cost feeds."""
    sources = open_sources(spark, source)
    feed_key = ["table_name", "source", "store_name"]
    feeds_df = union_by_name(
        sources.stored("web_sessions").withColumns(
            {"table_name": lit("web_sessions"), "source": lit("")}
        ),
        sources.stored("ad_costs").withColumn("table_name", lit("ad_costs")),
    )
    # Deduplicate first so the window processes only one row per feed and date.
    feed_dates_df = feeds_df.select(*feed_key, "date").distinct()
    previous_date = lag("date").over(Window.partitionBy(*feed_key).orderBy("date"))
    return feed_dates_df.select(
        *feed_key,
        date_add(previous_date, 1).alias("gap_from"),
        date_sub("date", 1).alias("gap_to"),
        (datediff("date", previous_date) - 1).alias("days"),
    ).where(col("days") > 0)


def feed_settling(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how many days daily sessions and platform costs take to reach their final values.

    `restated` is the net change to the feed's total from versions created `days_after` days after
    the reporting date. `completeness` is the fraction of the final total known by then. Use this
    to decide how many recent days a dashboard should mark as provisional.
    """
    sources = open_sources(spark, source)

    def compute_restatements(table_name: str, metric_col: str) -> DataFrame:
        key_columns = TABLES[table_name].key
        versions_df = sources.stored(table_name).withColumns(
            {
                "days_after": datediff(to_date("version_at"), "date"),
                "figure": zero_if_null(metric_col).cast(MONEY),
            }
        )
        # Each window partition has one row per `days_after` value.
        previous_value = lag("figure").over(
            Window.partitionBy(*key_columns).orderBy("days_after")
        )
        return get_latest_versions(versions_df, [*key_columns, "days_after"]).select(
            lit(table_name).alias("table_name"),
            "days_after",
            previous_value.isNull().alias("is_first"),
            (col("figure") - zero_if_null(previous_value)).alias("change"),
        )

    feed_window = Window.partitionBy("table_name")
    running_total = F.sum("restated").over(feed_window.orderBy("days_after"))
    return (
        union_by_name(
            compute_restatements("web_sessions", "sessions"),
            compute_restatements("ad_costs", "cost"),
        )
        .groupBy("table_name", "days_after")
        .agg(
            count_if("is_first").alias("new_records"),
            count_if(~col("is_first") & (col("change") != 0)).alias("changed_records"),
            total("change").alias("restated"),
        )
        .withColumn(
            "completeness",
            safe_divide(running_total, F.sum("restated").over(feed_window)),
        )
    )
