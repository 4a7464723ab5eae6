"""Cumulative stage metrics from Spark's in-memory status store."""

from collections import defaultdict

from pyspark.sql import SparkSession


def records_read(spark: SparkSession) -> int:
    """Return the cumulative input record count. Subtract two readings to measure an operation."""
    return _sum_stage_metric(spark, "inputRecords")


def records_shuffled(spark: SparkSession) -> int:
    """Return the cumulative shuffle write record count."""
    return _sum_stage_metric(spark, "shuffleWriteRecords")


def _sum_stage_metric(spark: SparkSession, metric: str) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        stage = stages.next()
        _RECORDS_BY_STAGE[metric][stage.stageId()] = getattr(stage, metric)()
    return sum(_RECORDS_BY_STAGE[metric].values())


# Cache per-stage metrics because Spark evicts old stages from the status store.
_RECORDS_BY_STAGE: dict[str, dict[int, int]] = defaultdict(dict)
