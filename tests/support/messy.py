"""Random synthetic source rows with deliberate inconsistencies and data quality issues.

Values have low cardinality, so ties, key collisions and unmatched join keys are common. Keys
are skewed: one value of each accounts for about a third of the rows.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.shop import Row, Shop

# Timestamps on either side of UTC midnight, warehouse-local midnight and the reporting cutoffs.
_BOUNDARY_TIMESTAMPS = (
    "1970-01-01 00:00",
    "2019-12-31 20:59:59",
    "2019-12-31 23:59:59",
    "2020-01-01 00:00",
    "2020-02-29 21:00",
    "2021-03-14 02:30",
    "2021-11-01 00:00",
    "2022-02-21 23:59:59.999999",
    "2022-02-22 00:00",
    "2022-03-01 00:00",
    "2022-03-22 00:00",
    "2022-04-02 08:00",
)
_STOREFRONTS = (
    *("North Shop", " North Shop ", "North Shop\t", "north shop", "North Outlet"),
    *("South Shop", "Pet Shop", "Odds Shop", "", "a/b=c%20", "Магазин 🙂"),
)
_GROUPS = ("North", "North ", "South", "Purina", "Other")
_SOURCES = ("seek", "поиск", "advcake", "addigital_network", "a / b", "", None)
_MEDIUMS = ("cpc", "cpc", "cpa", "CPC", None)
_SESSION_SOURCE_MEDIUMS = (
    *("seek / cpc", "поиск / cpc", "advcake / cpa", "late / cpc", "two\nlines / cpc"),
    *(
        "addigital_network / cpc",
        "addigital🙂network / cpc",
        "addigital / cpm",
        "AdDigital / cpc",
    ),
    *("no separator", "a / b / c", " / ", ""),
)
_COUPONS = (None, None, None, "", " ", "GFC10", " gfc10", "xG4С", "Get4you", "SPRING")
_PROMOTIONS = (None, "", "1", "1,2", " 2 ,,3,2", "01")


def add_messy_data(shop: Shop, seed: int, size: int = 300) -> None:
    """Add about `size` orders and a proportional number of rows to the other fact tables."""
    dice = _RandomValueGenerator(seed, keys=size // 2)
    table_specs: list[tuple[str, Callable[[_RandomValueGenerator], Row], int]] = [
        ("shop_orders", _make_order, size),
        ("order_items", _make_item, 2 * size),
        ("shipment_items", _make_line, 2 * size),
        ("return_items", _make_line, size),
        ("web_sessions", _make_session_row, 2 * size),
        ("ad_costs", _make_ad_cost, size),
        ("affiliate_commissions", _make_commission, size // 3),
    ]
    for table, make_row, row_count in table_specs:
        for row_index in range(row_count):
            row = shop.add(table, version_at=dice.moment(), **make_row(dice))
            for _ in range(30 if row_index == 0 else dice.choice((0, 0, 0, 0, 1))):
                shop.add(table, **row)


class _RandomValueGenerator(Random):
    def __init__(self, seed: int, keys: int):
        super().__init__(seed)
        self.keys = keys

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def key(self, spread: int = 1) -> int:
        return self.skewed(range(1, spread * self.keys))

    def project(self) -> str:
        return self.choice(("core", "core", "core", "core", "bazaar", "luxe"))

    def day(self) -> date:
        return self.skewed([date(2022, 2, 5) + timedelta(days) for days in range(47)])

    def moment(self) -> datetime | str:
        if self.random() < 0.25:
            return self.choice(_BOUNDARY_TIMESTAMPS)
        return datetime(2022, 2, 5) + timedelta(seconds=self.randrange(45 * 86_400))

    def money(self, places: int = 2) -> Decimal:
        return Decimal(
            self.choice((0, 1, 1, 1, 1)) * self.randint(-5_000, 40_000)
        ).scaleb(-places)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def units(self) -> int:
        return (
            70_000 if self.random() < 0.01 else self.choice((-1, 0, 1, 1, 1, 2, 3, 7))
        )


def _make_order(dice: _RandomValueGenerator) -> Row:
    entity_id = dice.key()
    last_order_id = dice.key() if dice.random() < 0.2 else entity_id
    return {
        "project": dice.project(),
        "entity_id": entity_id,
        "last_order_id": last_order_id,
        "last_increment_id": f"N{last_order_id}",
        "status": dice.skewed(
            ("complete", "pending", "shipped", "canceled", "closed", "Closed")
        ),
        "store_name": dice.skewed(_STOREFRONTS),
        "customer_id": dice.skewed(("7", "0", "0", "00", "", *range(10, 30))),
        "created_at": dice.moment(),
        "shipment_created_at": dice.choice((None, dice.moment(), dice.moment())),
        "rma_created_at": dice.choice((None, dice.moment())),
        "delivery_date": dice.choice((None, "2099-01-01", dice.day(), dice.day())),
        "subtotal": dice.maybe(3 * dice.money()),
        "shipping_amount": dice.maybe(dice.money()),
        "discount_amount": dice.maybe(dice.money()),
        "giftcard_amount": dice.maybe(dice.money()),
        "coupon_code": dice.choice(_COUPONS),
        "rule_ids": dice.choice(_PROMOTIONS),
        "utm_source": dice.skewed(_SOURCES),
        "utm_medium": dice.skewed(_MEDIUMS),
        "city": dice.choice((None, "", "Northtown")),
        "payment_method": dice.choice((None, "card", "cash")),
        "shipping_method": dice.choice((None, "courier")),
    }


def _make_item(dice: _RandomValueGenerator) -> Row:
    amount_columns = ("cost", "row_total", "row_total_with_discount", "returned_amount")
    return {
        "project": dice.project(),
        "order_item_id": dice.key(spread=2),
        "order_id": dice.key(),
        "is_last_edition": dice.choice((1, 1, 1, 1, 1, 1, 0, 2)),
        "created_at": dice.moment(),
        "product_id": dice.skewed(("1", "2", "10", "", "￮", "🙂")),
        "manufacturer": dice.choice(("Boilworks", "")),
        "attribute_set": dice.choice((None, "", "Kitchen")),
        "is_gift": dice.choice(("0", "0", "0", "", "1")),
        "item_rule_ids": dice.choice(_PROMOTIONS),
        "related_order_increment_id": f"N{dice.key()}" if dice.random() < 0.15 else "",
        "price": dice.choice(("9.99", "12.00")),
        **{
            name: dice.units()
            for name in ("qty_ordered", "qty_shipped", "qty_returned")
        },
        **{name: dice.money() for name in amount_columns},
    }


def _make_line(dice: _RandomValueGenerator) -> Row:
    line_id = dice.skewed(range(40))
    return {
        "project": dice.project(),
        "order_item_id": dice.key(spread=2),
        "shipment_item_id": line_id,
        "id": line_id,
        "type": dice.choice((0, 0, 0, 0, 1, 2)),
        "qty": dice.units(),
        "created_at": dice.moment(),
    }


def _make_session_row(dice: _RandomValueGenerator) -> Row:
    return {
        "store_name": dice.skewed(_GROUPS),
        "date": "2023-01-01" if dice.random() < 0.02 else dice.day(),
        "source_medium": dice.skewed(
            ("addigital_network / cpc", *_SESSION_SOURCE_MEDIUMS)
        ),
        "sessions": 900 if dice.random() < 0.06 else dice.randrange(12),
        "session_duration": dice.maybe(dice.randrange(1_000)),
    }


def _make_ad_cost(dice: _RandomValueGenerator) -> Row:
    return {
        "source": dice.skewed(
            ("Seek Ads", "SEEK ADS", "ПОИСК", "Paid", "get4click", "Unknown")
        ),
        "store_name": dice.skewed(_GROUPS),
        "date": dice.day(),
        "clicks": dice.randrange(4),
        "cost": dice.maybe(dice.money()),
    }


def _make_commission(dice: _RandomValueGenerator) -> Row:
    return {
        "commission_id": dice.key(),
        "store_name": dice.skewed(_GROUPS),
        "created_at": dice.moment(),
        "updated_at": dice.moment(),
        "final_commission": dice.maybe(dice.money(places=4)),
    }
