"""Size checks for choosing between a broadcast join and a shuffle join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from martwright.settings import SMALL_TABLE_BYTES


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total size of the input tables of `df` is within `SMALL_TABLE_BYTES`.

    Uses file sizes from the plan statistics, which are available without running a job but have
    no public Python API. Inputs of unknown size are treated as large.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(sizes) <= SMALL_TABLE_BYTES.value(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small; otherwise return it unchanged."""
    return broadcast(df) if is_small_input(df) else df
