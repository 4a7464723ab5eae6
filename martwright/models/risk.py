"""Predict the probability of order cancellations and item returns."""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    floor,
    from_json,
    greatest,
    lit,
    log2,
    unwrap_udt,
    zip_with,
)

from martwright.functions.dates import moment
from martwright.functions.money import COUNT, zero_if_null, total
from martwright.functions.orders import CANCELED, is_guest, storefront
from martwright.plans.orders import items_in_force, join_orders, find_hot_orders
from martwright.sources import ORDER_KEY, Source, open_sources
from martwright.storage import checkpoint, materialize

SCORE_FROM = date(2021, 11, 1)

# Features are hashed into a fixed number of buckets, so the model does not grow with the data.
_NUM_HASH_FEATURES = 1 << 14

# Prior standard deviation of the coefficients on the log-odds scale. Sets the L2 penalty.
_PRIOR_EFFECT_SCALE = 0.5

# L1 threshold: a category has zero weight until its outcome count is this far from the expected.
_MIN_NOTABLE_OUTCOMES = 3


def cancellation_risk_model(
    spark: SparkSession, source: Source, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict the cancellation probability of each order placed on or after `score_from`.

    The model is trained on earlier orders and uses only features available at order time.
    """
    orders = open_sources(spark, source).current("shop_orders")
    categorical_features = {
        "payment": col("payment_method"),
        "shipping": col("shipping_method"),
        "guest": is_guest(),
        "customer_group": col("customer_group"),
        "store": storefront(),
        "country": col("country_id"),
        "medium": col("utm_medium"),
        "coupon": col("coupon_code").isNotNull(),
    }
    return score_outcome(
        orders.withColumn("canceled", col("status") == CANCELED),
        ["project", "entity_id"],
        "canceled",
        categorical_features,
        {"value": _log2_bucket("subtotal")},
        score_from,
    )


def return_risk_model(
    spark: SparkSession, source: Source, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict the return probability of each shipped item ordered on or after `score_from`.

    The model is trained on earlier items, using product, price and order features.
    """
    sources = open_sources(spark, source)
    shipped_items = items_in_force(sources).where(col("qty_shipped") > 0)
    orders = sources.current("shop_orders").select(
        *ORDER_KEY, "payment_method", "customer_group"
    )
    items = join_orders(shipped_items, orders, find_hot_orders(sources), "left")
    categorical_cols = (
        "attribute_set",
        "manufacturer",
        "product_id",
        "payment_method",
        "customer_group",
    )
    return score_outcome(
        items.withColumn("returned", col("qty_returned") > 0),
        ["project", "order_item_id"],
        "returned",
        {name: col(name) for name in categorical_cols},
        {name: _log2_bucket(name) for name in ("price", "qty_ordered")},
        score_from,
    )


def score_outcome(
    df: DataFrame,
    key: list[str],
    label_col: str,
    categorical_features: Mapping[str, Column],
    numeric_features: Mapping[str, Column],
    score_from: date,
) -> DataFrame:
    """Fit a logistic regression to the rows created before `score_from` and score the rest.

    Regularization acts as a fixed prior: rare categories get zero weight, and its influence shrinks
    as the data grows. Null is treated as its own category, and unseen categories have no effect.
    """
    features = {
        **{
            f"level_{name}": coalesce(v.cast("string"), lit("?"))
            for name, v in categorical_features.items()
        },
        **{f"number_{name}": value for name, value in numeric_features.items()},
    }
    examples = materialize(
        df.select(
            *key,
            label_col,
            (col("created_at") < moment(score_from)).alias("is_past"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    scoring_df = examples.where(~col("is_past"))
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(features), outputCol="features"
    )
    # Group identical examples into weighted rows so iteration cost does not grow with history.
    train_df = checkpoint(
        hasher.transform(
            examples.where("is_past").groupBy(label_col, *features).count()
        ).select("features", "count", col(label_col).cast("double").alias("label"))
    )

    weights = col("count"), col("count") * col("label")
    num_examples, num_positives = train_df.agg(
        *(total(weight, COUNT) for weight in weights)
    ).first()
    if num_positives in (0, num_examples):
        smoothed_rate = (num_positives + 1) / (num_examples + 2)
        return scoring_df.select(
            *key, label_col, lit(smoothed_rate).alias("probability")
        )

    penalty = _MIN_NOTABLE_OUTCOMES + 1 / _PRIOR_EFFECT_SCALE**2
    model = LogisticRegression(
        weightCol="count",
        regParam=penalty / num_examples,
        elasticNetParam=_MIN_NOTABLE_OUTCOMES / penalty,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(train_df)
    return hasher.transform(scoring_df).select(
        *key, label_col, _predict_probability(model).alias("probability")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as an expression over the sparse `features` column.

    `model.transform` would serialize the training summary and with it the session, which fails in
    Spark 4.1 once that session has used an `Observation`.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-log_odds))


def _log2_bucket(amount_col: str) -> Column:
    """Bucket an amount on a log2 scale, which is precise enough for risk scoring."""
    return floor(log2(greatest(zero_if_null(amount_col), lit(0)) + 1))
