"""Customer segmentation by purchasing behavior."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop

from martwright.reports.customers import build_customer_profiles
from martwright.settings import RUN_DATE
from martwright.sources import Source, open_sources
from martwright.storage import checkpoint

_FEATURE_COLUMNS = ("recency_days", "orders", "revenue")

# In rare cases k-means produces an empty cluster; the fit is then retried with the next seed.
_SEEDS = (1, 2, 3)


def customer_segments(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, segments: int = 6
) -> DataFrame:
    """Assign each customer a zero-based k-means segment by recency, frequency and revenue.

    Features are log-transformed and standardized so that neither a few high spenders nor the
    currency unit dominates the distances.
    """
    customers = checkpoint(
        build_customer_profiles(open_sources(spark, source), run_date)
    )
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    means, stddevs = customers.select(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))

    scaled_features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=segments, maxIter=100, tol=0.005, solver="row", predictionCol="segment"
    )
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            break
    return model.transform(features_df).drop("features")
