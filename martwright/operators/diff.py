"""Compare two snapshots of a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per differing key, with the non-key columns in `old` and `new` structs.

    `change` is 'added', 'removed' or 'changed'. For changed rows, `changed_columns` is a sorted,
    comma-separated list of the columns that differ. Comparisons are null-safe.
    """
    value_cols = sorted(set(new.columns) - set(key))
    before, after = col("old"), col("new")
    changed_cols = [
        when(~before[name].eqNullSafe(after[name]), name) for name in value_cols
    ]
    return (
        old.select(*key, struct(*value_cols).alias("old"))
        .join(new.select(*key, struct(*value_cols).alias("new")), list(key), "full")
        .where(~before.eqNullSafe(after))
        .withColumn(
            "change",
            when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed"),
        )
        .withColumn(
            "changed_columns",
            when(col("change") == "changed", concat_ws(",", *changed_cols)),
        )
    )
