"""Predict each customer's spend over the coming months."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    lit,
    log1p,
    when,
)

from martwright.functions.dates import moment
from martwright.functions.money import safe_divide, total
from martwright.functions.orders import revenue
from martwright.plans.orders import customer_orders
from martwright.settings import RUN_DATE
from martwright.sources import Source, open_sources
from martwright.storage import checkpoint, materialize

# Order count at which a customer's average order value has the same weight as the global average.
_PRIOR_ORDERS = 5

_NUM_FEATURES = 4

# Regularization keeps the fit well-defined when a feature is constant across customers.
_REG_PARAM = 1e-4


def customer_future_value(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, days: int = 182
) -> DataFrame:
    """Predict each customer's orders and revenue for the `days` days starting at `run_date`.

    A Poisson regression is trained to predict order counts in the last `days` days from recency,
    tenure and frequency at the start of that period, then applied to features as of `run_date`.
    """
    cutoff_date = run_date - timedelta(days)
    customers = materialize(
        customer_orders(open_sources(spark, source))
        .where(col("created_at") < moment(run_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            total(revenue()).alias("revenue"),
            _customer_features(cutoff_date, days).alias("traits_then"),
            count_if(col("created_at") >= moment(cutoff_date)).alias("orders_since"),
            _customer_features(run_date, days).alias("traits"),
        )
    )
    global_aov = customers.select(
        safe_divide(F.sum("revenue"), F.sum("orders"))
    ).scalar()
    smoothed_aov = (col("revenue") + _PRIOR_ORDERS * global_aov) / (
        col("orders") + _PRIOR_ORDERS
    )
    return customers.select(
        "customer_id",
        "orders",
        "revenue",
        _expected_orders(customers).alias("expected_orders"),
    ).withColumn("expected_revenue", col("expected_orders") * smoothed_aov)


def _customer_features(as_of: date, days: int) -> Column:
    """Build a customer's feature array from orders before `as_of`, or null if there are none.

    The features are weeks since the last order, weeks since the first order, total order count
    and order count in the last `days` days.
    """
    days_ago = when(
        col("created_at") < moment(as_of), datediff(lit(as_of), "created_at")
    )
    weeks_ago = (floor(agg_func(days_ago) / 7) for agg_func in (F.min, F.max))
    order_count = count(days_ago)
    return when(
        order_count > 0, array(*weeks_ago, order_count, count_if(days_ago <= days))
    )


def _expected_orders(customers: DataFrame) -> Column:
    """Fit the model and return its prediction from `traits`, or 0 if no customer reordered."""

    def log_transform(features_col: str) -> list[Column]:
        return [log1p(col(features_col)[i]) for i in range(_NUM_FEATURES)]

    train_df = checkpoint(
        customers.where(col("traits_then").isNotNull())
        .groupBy("traits_then")
        .agg(avg("orders_since").alias("label"), count("*").alias("weight"))
        .withColumn("features", array_to_vector(array(*log_transform("traits_then"))))
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(max_label or 0.0)
    glm = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=_REG_PARAM
    )
    model = glm.fit(train_df)
    terms = (
        x * float(coef) for x, coef in zip(log_transform("traits"), model.coefficients)
    )
    return exp(sum(terms, lit(model.intercept)))
