"""Per-test Spark session configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from martwright.settings import HOT_KEY_ROWS, SMALL_TABLE_BYTES

# Exercise the large-scale code paths on a few hundred rows: disable small-table optimizations,
# lower the hot key threshold to 12 rows and turn off shuffle partition coalescing.
LARGE_SCALE = {
    SMALL_TABLE_BYTES.name: "0",
    HOT_KEY_ROWS.name: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
