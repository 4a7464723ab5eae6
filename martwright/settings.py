"""Business defaults, and the tuning settings that jobs read from the Spark session."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

# Jobs take dates as arguments instead of reading the system clock, so runs are reproducible.
RUN_DATE = date(2022, 3, 22)
PREVIOUS_RUN_DATE = date(2022, 2, 22)

# Traffic reports exclude orders placed before this date.
FIRST_ORDER_DATE = date(2020, 1, 1)

# Source timestamps are in UTC; the warehouses operate in UTC+3.
UTC_OFFSET_HOURS = 3


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark configuration."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Tables up to this size may be broadcast and skip hot key detection.
SMALL_TABLE_BYTES = IntSetting("spark.martwright.smallTableBytes", 8 * 1024 * 1024)

# Keys with at most this many rows are never split across tasks.
HOT_KEY_ROWS = IntSetting("spark.martwright.hotKeyRows", 100_000)

# Maximum number of changed keys to broadcast (as 8-byte hashes).
BROADCAST_KEYS = IntSetting("spark.martwright.broadcastKeys", 8_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
