"""Schema and keys of the order-item mart."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martwright.sources import ITEM_KEY

# Unique key within a single load.
ROW_KEY = [*ITEM_KEY, "shipment_item_id"]

# Upsert key across loads: a newer load replaces rows that match on all of these columns.
MART_KEY = [*ROW_KEY, "store_name", "status", "last_order_id"]

# Dashboards filter by order date, so stored files are sorted by it.
MART_SORT = ["order_created_at"]

# The 79 columns in the order and with the names that the dashboards expect. Quantities are
# signed, since returns are negative.
_MART_DDL = """
    project string not null, order_item_id string not null, shipment_item_id string not null,
    attribute_set string, business_group string, is_gift string not null, item_rule_ids string,
    manufacturer string not null, name string not null, order_id string not null,
    parent_group_product_sku string, price decimal(12,2) not null, product_id string not null,
    qty_returned int not null, qty_shipped int not null, retail_price decimal(18,2) not null,
    related_order_increment_id string not null, sku string not null,
    special_price decimal(18,2) not null,

    shipment_type string not null, qty int not null, shipped_qty int not null,
    cost decimal(18,2) not null, row_total decimal(18,2) not null,
    row_total_with_discount decimal(18,2) not null,
    order_created_at date not null, shipment_created_at date,

    order_week_from_to string not null, order_yearweek string not null,
    order_yearmonth string not null, order_yearquarter string not null,
    order_month_year string not null, order_year string not null,

    shipment_week_from_to string, shipment_yearweek string, shipment_yearmonth string,
    shipment_yearquarter string, shipment_month_year string, shipment_year string,

    city string, complete_date string, country_id string, coupon_code string,
    customer_group string, customer_id string not null, ext_type string not null,
    last_order_id string not null, partner_id string, payment_method string, region string,
    rule_ids string, shipping_description string, shipping_method string, shipping_type string,
    staff_id string, status string not null, store_id string, tags_customer string,
    tags_order string, utm_campaign string, utm_content string, utm_medium string,
    utm_source string, utm_term string,

    grand_total decimal(18,2) not null, total_cost decimal(18,2) not null,
    margin_rub decimal(18,2) not null, real_cost decimal(18,2) not null,
    fifo_cost decimal(18,2) not null, invoice_method string, store_name string not null,

    delivery_date date, delivery_week_from_to string, delivery_yearweek string,
    delivery_yearmonth string, delivery_yearquarter string, delivery_month_year string,
    delivery_year string,

    updated_at date not null
"""


@cache
def mart_schema(stamped: bool = True) -> StructType:
    """Return the mart schema; `stamped=False` omits `updated_at` for incremental tables."""
    schema = StructType.fromDDL(_MART_DDL)
    return StructType(
        [field for field in schema if stamped or field.name != "updated_at"]
    )


def select_summary_columns(mart: DataFrame) -> DataFrame:
    """Select the summary columns, dropping free-text attributes and rarely used calendar labels."""
    return mart.select([name for name in mart.columns if name in _SUMMARY_COLUMNS])


_SUMMARY_COLUMNS = frozenset("""
    project order_item_id shipment_item_id order_id last_order_id customer_id store_name status
    product_id name manufacturer attribute_set is_gift price retail_price special_price cost
    shipment_type qty shipped_qty qty_shipped qty_returned invoice_method
    row_total row_total_with_discount grand_total total_cost real_cost fifo_cost margin_rub
    order_created_at order_yearmonth order_yearquarter
    shipment_created_at shipment_yearmonth shipment_yearquarter
    delivery_date delivery_yearmonth delivery_yearquarter updated_at
    """.split())
