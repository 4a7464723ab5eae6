"""Find the source rows needed to update the order-item mart incrementally."""

from pyspark.sql import DataFrame

from martwright.operators.skew import lookup_join
from martwright.operators.unions import union_by_name
from martwright.plans.lines import get_stored_lines
from martwright.sources import ITEM_KEY, ITEM_ORDER_KEY, ORDER_KEY, Sources
from martwright.storage import materialize

# The incrementally loaded source tables of the order-item mart.
ITEM_TABLES = ("order_items", "shipment_items", "return_items")
MART_TABLES = ("shop_orders", *ITEM_TABLES)


def get_affected_history(history: Sources, changes: Sources) -> Sources:
    """Return all source rows for items with a changed version, line or order, and for their orders.

    `history` holds all rows, including `changes`. An item is linked to every order that any of
    its versions references, which may select unaffected items but never misses an affected one.
    """

    def get_distinct_keys(key_cols: list[str], *dfs: DataFrame) -> DataFrame:
        return materialize(
            union_by_name(*(df.select(*key_cols) for df in dfs)).distinct()
        )

    def filter_history(
        table_name: str, keys_df: DataFrame, key_cols: list[str]
    ) -> DataFrame:
        return lookup_join(
            history.stored(table_name), keys_df.toDF(*key_cols), key_cols, "left_semi"
        )

    changed_order_keys = get_distinct_keys(ORDER_KEY, changes.stored("shop_orders"))
    items_in_changed_orders = filter_history(
        "order_items", changed_order_keys, ITEM_ORDER_KEY
    )
    item_keys = get_distinct_keys(
        ITEM_KEY,
        items_in_changed_orders,
        changes.stored("order_items"),
        get_stored_lines(changes),
    )
    tables = {
        name: materialize(filter_history(name, item_keys, ITEM_KEY))
        for name in ITEM_TABLES
    }
    parent_order_keys = get_distinct_keys(ITEM_ORDER_KEY, tables["order_items"])
    tables["shop_orders"] = materialize(
        filter_history("shop_orders", parent_order_keys, ORDER_KEY)
    )
    return history.replacing(tables)
