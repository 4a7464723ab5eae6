"""Allocation of order item revenue and cost to shipment and return lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from martwright.functions.dates import moment
from martwright.functions.money import MONEY, zero_if_null, prorate
from martwright.operators.skew import salted_join
from martwright.plans.lines import (
    SHIPMENT,
    busy_items,
    has_line,
    is_return,
    is_shipment,
    get_stored_lines,
)
from martwright.plans.orders import items_in_force
from martwright.sources import ITEM_KEY, Source, open_sources

# Values of the mart's `shipment_type`.
SHIPPED = "shipment"
RETURNED = "rma"
UNSHIPPED = "w/o shipment"


def join_item_lines(
    items: DataFrame, lines: DataFrame, hot_items: DataFrame | None
) -> DataFrame:
    """Return one row per item and line. An item without lines gets one row with a null `type`."""
    renamed_lines = lines.select(
        *ITEM_KEY,
        "type",
        "line_id",
        col("qty").alias("line_qty"),
        col("created_at").alias("line_created_at"),
    )
    return salted_join(renamed_lines, items, ITEM_KEY, "right", hot_items, ["line_id"])


def fill_missing_lines(item_lines: DataFrame) -> DataFrame:
    """Fill in a zero-quantity shipment dated 1970-01-01 for items without lines.

    This mimics a database whose outer joins return zeros instead of nulls, so that results
    can be reconciled when migrating from one.
    """
    return item_lines.withColumns(
        {
            "type": coalesce("type", lit(SHIPMENT)),
            "line_qty": zero_if_null("line_qty"),
            "line_created_at": coalesce("line_created_at", moment(date(1970, 1, 1))),
        }
    )


def with_economics(item_lines: DataFrame) -> DataFrame:
    """Replace item amounts with prorated line amounts, and add cost and margin.

    A shipment gets its share of the charged amount, and a return gets a negative share of the
    refunded amount. Discounted revenue is always prorated by shipped quantity, so it is zero
    until a unit ships, and an unshipped item shows its cost as a loss.
    """
    sign = when(is_return(), -1).otherwise(1)
    with_quantities = item_lines.withColumns(
        {
            "shipment_type": when(is_shipment(), SHIPPED)
            .when(is_return(), RETURNED)
            .otherwise(UNSHIPPED),
            "qty": coalesce("line_qty", "qty_ordered"),
            "shipped_qty": sign * zero_if_null("line_qty"),
            "cost": when(is_return(), -col("cost")).otherwise(col("cost")),
            "units_of_type": when(is_shipment(), col("qty_shipped")).when(
                is_return(), col("qty_returned")
            ),
        }
    )

    def prorate_to_line(amount_col: str, total_qty_col: str) -> Column:
        amount = when(is_return(), -col("returned_amount")).otherwise(col(amount_col))
        line_amount = prorate(amount, col("line_qty"), col(total_qty_col))
        return when(has_line(), line_amount).otherwise(col(amount_col))

    zero = lit(0).cast(MONEY)
    revenue = when(col("qty_shipped") == 0, zero).otherwise(
        prorate_to_line("row_total_with_discount", "qty_shipped")
    )
    prorated = with_quantities.withColumns(
        {
            "row_total": prorate_to_line("row_total", "units_of_type"),
            "grand_total": revenue,
            "total_cost": (col("cost") * col("qty")).cast(MONEY),
        }
    )

    # Margin is zero while the item's quantity for this line type (shipped or returned) is still 0.
    margin = when(col("units_of_type") == 0, zero).otherwise(
        (col("grand_total") - col("total_cost")).cast(MONEY)
    )
    return prorated.withColumns(
        {"row_total_with_discount": col("grand_total"), "margin_rub": margin}
    ).drop("units_of_type")


def item_line_economics(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, cost and margin for every stored line.

    Includes duplicate lines and items without lines.
    """
    sources = open_sources(spark, source)
    item_lines = join_item_lines(
        items_in_force(sources), get_stored_lines(sources), busy_items(sources)
    )
    return with_economics(item_lines).select(
        "project",
        "order_item_id",
        "line_id",
        "shipment_type",
        "qty",
        "shipped_qty",
        "row_total",
        "grand_total",
        "total_cost",
        "margin_rub",
    )
