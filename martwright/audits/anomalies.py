"""Anomaly detection on daily session counts per traffic source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, unix_date

from martwright.functions.money import zero_if_null, safe_divide
from martwright.sources import Source, open_sources


def session_anomalies(
    spark: SparkSession,
    source: Source,
    lookback_days: int = 28,
    min_history_days: int = 7,
    deviations: int = 3,
) -> DataFrame:
    """Return session counts more than `deviations` standard deviations from the trailing mean.

    Days missing from the feed are excluded from the history. The comparison uses integer
    arithmetic, so floating-point error cannot flag a count that is exactly on the threshold.
    """
    # Each series has one current row per day, which bounds the window partition size.
    series_window = Window.partitionBy("source_medium", "store_name").orderBy(
        unix_date("date")
    )

    def trailing_sum(value: Column) -> Column:
        """Compute a sliding sum as the difference of two cumulative sums, which take one pass."""
        cumulative_sum, expired_sum = (
            zero_if_null(
                F.sum(value).over(
                    series_window.rangeBetween(Window.unboundedPreceding, -offset_days)
                )
            )
            for offset_days in (1, lookback_days + 1)
        )
        return cumulative_sum - expired_sum

    sessions = col("sessions").cast("decimal(19,0)")
    history_df = (
        open_sources(spark, source)
        .current("web_sessions")
        .withColumns(
            {
                "history_days": trailing_sum(lit(1)),
                "sum": trailing_sum(sessions),
                "squares": trailing_sum(sessions * sessions),
            }
        )
    )

    # The deviation from the mean is scaled by `days`, and the variance by `days` squared.
    days = col("history_days")
    scaled_deviation = days * sessions - col("sum")
    scaled_variance = days * col("squares") - col("sum") * col("sum")
    is_outlier = scaled_deviation * scaled_deviation > deviations**2 * scaled_variance
    return history_df.where(
        (days >= min_history_days) & (scaled_variance > 0) & is_outlier
    ).select(
        "store_name",
        "source_medium",
        "date",
        "sessions",
        "history_days",
        safe_divide("sum", days).alias("mean_sessions"),
        safe_divide(sqrt(scaled_variance), days).alias("stddev_sessions"),
        safe_divide(scaled_deviation, sqrt(scaled_variance)).alias("z_score"),
    )
