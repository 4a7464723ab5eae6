"""Daily order forecasts for each storefront, alongside actual order counts.

A forecast is the store's weekly level multiplied by its day-of-week share. Both are exponentially
weighted means. High-volume stores have less noisy counts and rely on recent weeks, while
low-volume stores average over more weeks and shrink toward the platform-wide weekday seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sqrt,
    to_date,
    try_divide,
    when,
)

from martwright.functions.dates import moment
from martwright.functions.money import zero_if_null
from martwright.functions.orders import storefront
from martwright.settings import PREVIOUS_RUN_DATE
from martwright.sources import Source, open_sources
from martwright.storage import checkpoint

# Candidates for the relative weekly drift of a store's true level. A backtest selects the best.
_LEVEL_DRIFTS = (0.04, 0.08, 0.16)
_WEEKDAY_DRIFT = 0.005

# Order count at which a store's weekday seasonality has the same weight as the platform's.
_WEEKDAY_PRIOR_ORDERS = 500

_RECENT_WEEKS = 26


def store_order_forecast(
    spark: SparkSession, source: Source, start: date = PREVIOUS_RUN_DATE, weeks: int = 4
) -> DataFrame:
    """Return daily forecast and actual orders per store for `weeks` weeks from `start`.

    The decay rate is selected by backtesting on the last weeks of history. Orders placed on or
    after `start` do not affect the forecast.
    """
    orders = open_sources(spark, source).current("shop_orders")
    stores = checkpoint(_store_summaries(orders, start, weeks))

    def sum_arrays(name: str, length: int) -> Column:
        return array(*(zero_if_null(F.sum(col(name)[i])) for i in range(length)))

    errors, weekday_totals = stores.agg(
        sum_arrays("errors", len(_LEVEL_DRIFTS)), sum_arrays("weekdays", 7)
    ).first()
    level = col("levels")[errors.index(min(errors))]
    prior = lit(
        [
            _WEEKDAY_PRIOR_ORDERS * (count + 1) / (sum(weekday_totals) + 7)
            for count in weekday_totals
        ]
    )

    weekday = col("day") % 7
    total_weight = col("all_weekdays") + _WEEKDAY_PRIOR_ORDERS
    return stores.select(
        "*", posexplode("actuals").alias("day", "actual_orders")
    ).select(
        "store_name",
        date_add(lit(start), "day").alias("date"),
        "actual_orders",
        (level * (col("weekdays")[weekday] + prior[weekday]) / total_weight).alias(
            "forecast_orders"
        ),
    )


def _decay_factor(drift: float) -> Column:
    """Return the weight of a week relative to the next, given the store's `weekly_orders`.

    Derived from the steady-state Kalman filter for a random walk with Poisson observations.
    """
    snr = col("weekly_orders") * drift**2
    return 1 / (1 + snr / 2 + sqrt(snr + snr * snr / 4))


def _weekly_orders() -> Column:
    """Estimate a store's weekly order volume from its daily rows; null if it has no history."""
    store_window = Window.partitionBy("store_name")
    weeks_ago = col("weeks_ago")

    def sum_orders_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count"))).over(store_window)

    # Also use the recent mean: one outlier with a very old date makes the overall mean far too low.
    return greatest(
        try_divide(
            sum_orders_if(weeks_ago >= 0), F.max(weeks_ago).over(store_window) + 1
        ),
        sum_orders_if(weeks_ago.between(0, _RECENT_WEEKS - 1)) / _RECENT_WEEKS,
    )


def _store_summaries(orders: DataFrame, start: date, weeks: int) -> DataFrame:
    """Aggregate to one row per store with order history. Missing days count as zero orders."""
    day, weeks_ago = col("day"), col("weeks_ago")
    daily_counts = (
        orders.where(col("created_at") < moment(start + timedelta(weeks=weeks)))
        .groupBy(
            storefront().alias("store_name"),
            datediff(to_date("created_at"), lit(start)).alias("day"),
        )
        .count()
        .withColumn("weeks_ago", floor((-day - 1) / 7))
        .withColumn("weekly_orders", _weekly_orders())
        .where(col("weekly_orders") > 0)
        .withColumn("fading", array(*map(_decay_factor, _LEVEL_DRIFTS)))
        .withColumn(
            "faded",
            when(day < 0, col("count") * _decay_factor(_WEEKDAY_DRIFT) ** weeks_ago),
        )
    )

    def sum_if(condition: Column, value: Column = col("count")) -> Column:
        return zero_if_null(F.sum(when(condition, value)))

    def estimate_level(drift_index: int, holdout_weeks: int) -> Column:
        """Return the weighted weekly mean since the first order, excluding the holdout weeks."""
        decay = col("fading")[drift_index]
        weighted_sum = sum_if(
            weeks_ago >= holdout_weeks,
            col("count") * decay ** (weeks_ago - holdout_weeks),
        )
        train_weeks = greatest(F.max(weeks_ago) + 1 - holdout_weeks, lit(1))
        return weighted_sum * (1 - F.max(decay)) / (1 - F.max(decay) ** train_weeks)

    def compute_backtest_error(drift_index: int) -> Column:
        """Sum the squared errors of forecasts made 1 to `weeks` weeks before `start`."""
        residuals = (
            estimate_level(drift_index, horizon)
            - sum_if(weeks_ago.between(0, horizon - 1)) / horizon
            for horizon in range(1, weeks + 1)
        )
        return sum(residual**2 for residual in residuals)

    drift_indices = range(len(_LEVEL_DRIFTS))
    return daily_counts.groupBy("store_name").agg(
        array(*(estimate_level(drift_index, 0) for drift_index in drift_indices)).alias(
            "levels"
        ),
        array(*map(compute_backtest_error, drift_indices)).alias("errors"),
        array(*(sum_if(pmod(day, 7) == i, col("faded")) for i in range(7))).alias(
            "weekdays"
        ),
        F.sum("faded").alias("all_weekdays"),
        array(*(sum_if(day == offset) for offset in range(7 * weeks))).alias("actuals"),
    )
