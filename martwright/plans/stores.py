"""Map a storefront to its store group, the group's main store view and that view's project."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from martwright.functions.orders import storefront
from martwright.sources import Sources

# Fallback label (Russian for "the rest") for values that match no rule or mapping.
UNASSIGNED = "Остальное"

# The catch-all store group and the luxury project are out of scope for marketing.
CATCH_ALL_GROUP = "Other"
UNMARKETED_PROJECT = "luxe"


def with_store_group(
    df: DataFrame, sources: Sources, output_col: str = "store_group"
) -> DataFrame:
    """Add the group of the already trimmed `store_name`; null for an unmapped storefront."""
    store_groups = sources.lookup("store_groups").withColumnRenamed(
        "store_group_nm", output_col
    )
    return df.join(store_groups, "store_name", "left")


def with_store_view(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the `view_name` of the group `short_store_name`, and a non-null `store_name_filter`."""
    return df.join(
        sources.lookup("store_view_map"), "short_store_name", "left"
    ).withColumn("store_name_filter", coalesce("view_name", lit(UNASSIGNED)))


def get_view_projects(sources: Sources) -> DataFrame:
    """Return the `project` of each `store_name_filter`. A view may appear more than once."""
    return sources.lookup("store_views").withColumnRenamed("name", "store_name_filter")


def get_orders_with_store_group(sources: Sources) -> DataFrame:
    """Return current orders of any status with a trimmed `store_name` and its `store_group`."""
    orders = sources.current("shop_orders").withColumn("store_name", storefront())
    return with_store_group(orders, sources)


def is_marketed() -> Column:
    """Check whether an order comes from a mapped store that is in scope for marketing."""
    return (col("project") != UNMARKETED_PROJECT) & (
        col("store_group") != CATCH_ALL_GROUP
    )
