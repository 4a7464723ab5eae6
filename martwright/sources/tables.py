"""Declared schemas and keys of the source tables.

Non-static tables are append-only. `row_id` is the load sequence number; a retried delivery
duplicates the entire row. Versioned tables have multiple rows per key, ordered by `version_at`.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

# Keys start with their most selective column, because Spark's sort prefix uses the first column.
ORDER_KEY = ["entity_id", "project"]
ITEM_KEY = ["order_item_id", "project"]
ITEM_ORDER_KEY = ["order_id", "project"]


@dataclass(frozen=True)
class SourceTable:
    """A source table. `key` is set only if versioned, and `time_column` only if append-only."""

    name: str
    ddl: str
    key: list[str] | None = None
    time_column: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


_SHOP_ORDERS = SourceTable(
    "shop_orders",
    """
    row_id bigint not null, version_at timestamp_ntz not null,
    project string not null, entity_id string not null,
    last_order_id string not null, last_increment_id string not null,
    created_at timestamp_ntz not null, status string not null,
    shipment_created_at timestamp_ntz, rma_created_at timestamp_ntz, complete_date string,
    shipping_amount decimal(18,2), store_name string not null, store_id string,
    delivery_date date, subtotal decimal(18,2), discount_amount decimal(18,2),
    giftcard_amount decimal(18,2), coupon_code string, rule_ids string,
    utm_source string, utm_medium string, utm_campaign string, utm_content string, utm_term string,
    customer_id string not null, customer_group string,
    city string, region string, country_id string,
    ext_type string not null, partner_id string, staff_id string, payment_method string,
    shipping_description string, shipping_method string, shipping_type string,
    tags_customer string, tags_order string
    """,
    key=ORDER_KEY,
    time_column="version_at",
)

_ORDER_ITEMS = SourceTable(
    "order_items",
    """
    row_id bigint not null, version_at timestamp_ntz not null,
    project string not null, order_item_id string not null, order_id string not null,
    is_last_edition int not null, created_at timestamp_ntz not null,
    product_id string not null, sku string not null, parent_group_product_sku string,
    name string not null, manufacturer string not null, attribute_set string,
    business_group string, is_gift string not null, item_rule_ids string,
    related_order_increment_id string not null,
    qty_ordered int not null, qty_shipped int not null, qty_returned int not null,
    price decimal(12,2) not null, retail_price decimal(18,2) not null,
    special_price decimal(18,2) not null, cost decimal(18,2) not null,
    row_total decimal(18,2) not null, row_total_with_discount decimal(18,2) not null,
    returned_amount decimal(18,2) not null
    """,
    key=ITEM_KEY,
    time_column="version_at",
)

_SHIPMENT_ITEMS = SourceTable(
    "shipment_items",
    """
    row_id bigint not null, project string not null, order_item_id string not null,
    shipment_item_id bigint not null, type int not null, qty int not null,
    created_at timestamp_ntz not null
    """,
    time_column="created_at",
)

_RETURN_ITEMS = SourceTable(
    "return_items",
    """
    row_id bigint not null, project string not null, order_item_id string not null,
    id bigint not null, qty int not null, created_at timestamp_ntz not null
    """,
    time_column="created_at",
)

_WEB_SESSIONS = SourceTable(
    "web_sessions",
    """
    row_id bigint not null, version_at timestamp_ntz not null,
    store_name string not null, date date not null, source_medium string not null,
    sessions bigint not null, users bigint not null, new_users bigint not null,
    pageviews bigint not null, session_duration bigint
    """,
    key=["date", "store_name", "source_medium"],
    time_column="version_at",
)

_AD_COSTS = SourceTable(
    "ad_costs",
    """
    row_id bigint not null, version_at timestamp_ntz not null,
    source string not null, store_name string not null, date date not null,
    clicks bigint not null, cost decimal(18,2)
    """,
    key=["date", "store_name", "source"],
    time_column="version_at",
)

_AFFILIATE_COMMISSIONS = SourceTable(
    "affiliate_commissions",
    """
    row_id bigint not null, version_at timestamp_ntz not null,
    commission_id bigint not null, store_name string not null,
    created_at timestamp_ntz not null, updated_at timestamp_ntz not null,
    final_commission decimal(18,4)
    """,
    key=["commission_id"],
    time_column="version_at",
)

_CALENDAR_DAYS = SourceTable(
    "calendar_days",
    """
    date date not null, week_from_to string not null, yearweek string not null,
    yearmonth string not null, yearquarter string not null, month_year string not null,
    year string not null, days_in_month int not null
    """,
)

_SOURCE_RULES = SourceTable(
    "source_rules",
    """
    rule_id bigint not null, rule_set string not null,
    pattern string not null, label string not null
    """,
)

_STORE_GROUPS = SourceTable(
    "store_groups", "store_name string not null, store_group_nm string not null"
)

_STORE_VIEW_MAP = SourceTable(
    "store_view_map", "short_store_name string not null, view_name string not null"
)

_STORE_VIEWS = SourceTable(
    "store_views", "name string not null, project string not null"
)

TABLES = {
    table.name: table
    for table in (
        _SHOP_ORDERS,
        _ORDER_ITEMS,
        _SHIPMENT_ITEMS,
        _RETURN_ITEMS,
        _WEB_SESSIONS,
        _AD_COSTS,
        _AFFILIATE_COMMISSIONS,
        _CALENDAR_DAYS,
        _SOURCE_RULES,
        _STORE_GROUPS,
        _STORE_VIEW_MAP,
        _STORE_VIEWS,
    )
}
