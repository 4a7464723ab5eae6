"""Tests for the traffic and cost mart and its components, using hand-computed expected rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martwright.audits.costs import commission_restatement
from martwright.plans.channels import classify_channel, order_source_detail
from martwright.plans.cost_allocation import source_cost_allocation
from martwright.plans.costs import coupon_partner_cost, daily_commission_cost
from tests.support.compare import rows

PAID_SOURCE_MEDIUM = "addigital_network / cpc"


def test_source_medium_is_split_and_classified_without_normalization(spark, shop):
    for source_medium in (
        "seek / cpc",
        "late / cpc",
        "seek / CPC",
        "a / b / c",
        "bare",
    ):
        shop.visits(source_medium)
    shop.order(utm_source="seek")
    assert rows(classify_channel(spark, shop.deliver())) == [
        (None, None, None, None, "Остальное"),
        ("a / b / c", "a", "b", None, "Остальное"),
        ("bare", "bare", "", None, "Остальное"),
        ("late / cpc", "late", "cpc", 50, "Paid"),
        ("seek / CPC", "seek", "CPC", None, "Остальное"),
        ("seek / cpc", "seek", "cpc", 10, "Seek Ads"),
    ]


def test_coupon_partner_attribution_and_fee_apply_only_to_marketed_stores(spark, shop):
    order_fields = {"utm_source": "seek", "utm_medium": "cpc", "subtotal": "99.99"}
    shop.order(1, **order_fields)
    shop.order(2, **order_fields, coupon_code="GFC")
    shop.order(3, **order_fields, coupon_code="GFC", store_name="Pet Shop")
    shop.order(
        4, **order_fields, coupon_code="GFC", store_name="South Shop", status="canceled"
    )
    shop.order(5, **order_fields, coupon_code="GFC", store_name="Odds Shop")
    shop.order(6, **order_fields, coupon_code="GFC", store_name="Unlisted")
    shop.order(7, **order_fields, coupon_code="GFC", project="luxe")
    folder = shop.deliver()
    assert rows(order_source_detail(spark, folder), "entity_id", "source") == [
        ("1", "Seek"),
        *((order_id, "Get4Click") for order_id in "234"),
    ]
    assert rows(coupon_partner_cost(spark, folder), "store_name", "cost") == [
        ("North", "3.99"),
        ("Purina", "5.99"),
        ("South", "0.00"),
    ]


@pytest.mark.parametrize(
    ("run_date", "expected"),
    [
        (date(2020, 2, 1), []),
        (date(2020, 2, 4), [("33.3333", "2020-02-01", 3)]),
        (date(2020, 3, 1), []),
        (date(2020, 4, 15), [("3.2258", "2020-03-01", 31)]),
    ],
)
def test_commission_moves_to_update_month_after_creation_month_ends(
    spark, shop, run_date, expected
):
    shop.commission(
        1, 100, created_at="2020-02-01 00:00", updated_at="2020-03-05 00:00"
    )
    daily_cost_df = daily_commission_cost(spark, shop.deliver(), run_date)
    assert (
        rows(daily_cost_df.groupBy("cost").agg(F.min("date"), count("*"))) == expected
    )


def test_commission_restatements_net_to_zero_per_store(spark, messy):
    store_totals_df = (
        commission_restatement(spark, messy).groupBy("store_name").sum("delta")
    )
    assert {delta for _, delta in rows(store_totals_df)} == {"0.0000"}


def test_cost_allocation_preserves_rounding_remainders_and_days_without_sessions(
    spark, shop
):
    for source in "abc":
        shop.visits(f"{source} / cpc")
    shop.ad_cost("Paid", 1)
    shop.visits("seek / cpc", sessions=0)
    shop.ad_cost("Seek Ads", 7)
    assert rows(
        source_cost_allocation(spark, shop.deliver()), "source_medium", "cost"
    ) == [
        (None, "7.0000"),
        ("a / cpc", "0.3333"),
        ("b / cpc", "0.3333"),
        ("c / cpc", "0.3334"),
    ]
