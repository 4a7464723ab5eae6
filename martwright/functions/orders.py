"""Business definitions of an order's store, traffic source and revenue.

All expressions expect the original column names of the source tables.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, greatest, lit, lower, trim

# Statuses of orders that generate no revenue: canceled or fully refunded.
CANCELED = "canceled"
LOST_STATUSES = (CANCELED, "closed")

# All guests share this customer id.
GUEST_CUSTOMER_ID = "0"

SOURCE_MEDIUM_SEPARATOR = " / "

# Substrings that identify the coupon partner's codes. The last two end in the Cyrillic letter
# that looks like a Latin "c", which customers type just as often.
PARTNER_COUPON_MARKERS = ("gfc", "g4c", "get4", "g4с", "gfс")


def is_lost() -> Column:
    return col("status").isin(*LOST_STATUSES)


def is_guest() -> Column:
    return col("customer_id") == GUEST_CUSTOMER_ID


def is_gift() -> Column:
    return col("is_gift") == "1"


def storefront() -> Column:
    """Return the store name with surrounding spaces trimmed. Tabs and case are preserved."""
    return trim("store_name")


def source_medium() -> Column:
    """Format the UTM tags as web analytics' "source / medium"; null if either tag is null."""
    return concat("utm_source", lit(SOURCE_MEDIUM_SEPARATOR), "utm_medium")


def net_total() -> Column:
    """Return the amount due: negative if a gift card exceeds it, null if any input is null."""
    gross_total = col("subtotal") + col("shipping_amount")
    return gross_total - col("discount_amount") - col("giftcard_amount")


def revenue() -> Column:
    """Return the net total, treating negative and null totals as 0."""
    return greatest(net_total(), lit(0))


def has_partner_coupon() -> Column:
    return lower("coupon_code").rlike("|".join(PARTNER_COUPON_MARKERS))
