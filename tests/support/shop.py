"""Row-by-row test data builder for the shop's source tables. All data is synthetic."""

from calendar import monthrange
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources import TABLES

Row = dict[str, Any]

DAY = "2021-06-10"
NOON = f"{DAY} 12:00"

# Default column values that tests can override. Optional columns not listed here are null.
_DEFAULTS = {
    "version_at": NOON,
    "created_at": NOON,
    "updated_at": NOON,
    "date": DAY,
    "project": "core",
    "status": "complete",
    "customer_id": "7",
    "ext_type": "web",
    "subtotal": 100,
    "shipping_amount": 0,
    "discount_amount": 0,
    "giftcard_amount": 0,
    "order_id": "1",
    "is_last_edition": 1,
    "product_id": "kettle",
    "sku": "K-1",
    "name": "Kettle",
    "manufacturer": "Boilworks",
    "is_gift": "0",
    "related_order_increment_id": "",
    "qty_ordered": 1,
    "qty_shipped": 1,
    "qty_returned": 0,
    "price": 100,
    "retail_price": 100,
    "special_price": 0,
    "cost": 60,
    "row_total": 100,
    "row_total_with_discount": 100,
    "returned_amount": 0,
    "type": 0,
    "qty": 1,
    "store_name": "North",
    "sessions": 10,
    "users": 8,
    "new_users": 3,
    "pageviews": 40,
    "clicks": 5,
}

_FIXED_ROWS = {
    "store_groups": [
        ("North Shop", "North"),
        ("North Outlet", "North"),
        ("South Shop", "South"),
        ("Pet Shop", "Purina"),
        ("Odds Shop", "Other"),
    ],
    "store_view_map": [
        ("North", "North Shop"),
        ("South", "South Shop"),
        ("Other", "Odds Shop"),
    ],
    "store_views": [
        ("North Shop", "core"),
        ("South Shop", "core"),
        ("South Shop", "bazaar"),
    ],
    "source_rules": [
        (50, "channel", "% / cpc", "Paid"),
        (10, "channel", "seek / cpc", "Seek Ads"),
        (20, "channel", "advcake / cpa", "Advcake"),
        (30, "channel", "addigital_network / cpc", "Addigital"),
        (40, "channel", "поиск / cpc", "Поиск"),
        (60, "channel", "late / cpc", "Never wins"),
        (70, "channel", "% / pigeon", "Never matches"),
        (110, "order", "%addigital%", "Addigital"),
        (120, "order", "seek / %", "Seek"),
    ],
}


class Shop:
    """Buffer rows until `deliver` appends them as new Parquet files to the tables in `folder`.

    Values may be strings or numbers; they are cast to the types in the table schema.
    """

    def __init__(self, folder: Path):
        self.folder = folder
        self._numbers = count(1)
        self._pending: dict[str, list[Row]] = {name: [] for name in TABLES}
        self._pending["calendar_days"] = _make_calendar_rows(
            date(2019, 1, 1), date(2022, 12, 31)
        )
        for name, seed_rows in _FIXED_ROWS.items():
            self._pending[name] = [
                dict(zip(TABLES[name].schema.names, row)) for row in seed_rows
            ]

    def add(self, table: str, **values: Any) -> Row:
        row = {**_DEFAULTS, "row_id": next(self._numbers), **values}
        self._pending.setdefault(table, []).append(row)
        return row

    def order(self, entity_id: Any = 1, **values: Any) -> Row:
        default_ids = {"last_order_id": entity_id, "last_increment_id": f"N{entity_id}"}
        values = {**default_ids, "store_name": "North Shop", **values}
        return self.add("shop_orders", entity_id=entity_id, **values)

    def item(self, item_id: Any = 1, **values: Any) -> Row:
        return self.add("order_items", order_item_id=item_id, **values)

    def shipment(self, line_id: int, item_id: Any = 1, **values: Any) -> Row:
        return self.add(
            "shipment_items", shipment_item_id=line_id, order_item_id=item_id, **values
        )

    def refund(self, line_id: int, item_id: Any = 1, **values: Any) -> Row:
        return self.add("return_items", id=line_id, order_item_id=item_id, **values)

    def visits(self, source_medium: str, **values: Any) -> Row:
        return self.add("web_sessions", source_medium=source_medium, **values)

    def ad_cost(self, source: str, cost: Any, **values: Any) -> Row:
        return self.add("ad_costs", source=source, cost=cost, **values)

    def commission(self, commission_id: int, amount: Any, **values: Any) -> Row:
        values = {"commission_id": commission_id, "final_commission": amount, **values}
        return self.add("affiliate_commissions", **values)

    def deliver(self, files: int = 1) -> str:
        """Flush buffered rows to Parquet and return the source directory."""
        for name, rows in self._pending.items():
            path = self.folder / f"{name}.parquet"
            path.mkdir(parents=True, exist_ok=True)
            for part in range(files):
                table = _to_arrow_table(
                    rows[part::files], to_arrow_schema(TABLES[name].schema)
                )
                pq.write_table(table, path / f"{next(self._numbers)}.parquet")
        self._pending = {}
        return str(self.folder)


def _to_arrow_table(rows: list[Row], schema: pa.Schema) -> pa.Table:
    def build_column(field: pa.Field) -> pa.Array:
        values = (row.get(field.name) for row in rows)
        strings = [None if value is None else str(value) for value in values]
        return pa.array(strings, pa.string()).cast(field.type)

    return pa.table({field.name: build_column(field) for field in schema})


def _make_calendar_rows(start_date: date, end_date: date) -> list[Row]:
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        {
            "date": day,
            "week_from_to": f"week of {day - timedelta(day.weekday())}",
            "yearweek": f"{day:%G%V}",
            "yearmonth": f"{day:%Y%m}",
            "yearquarter": f"{day.year}Q{(day.month + 2) // 3}",
            "month_year": f"{day:%m %Y}",
            "year": day.year,
            "days_in_month": monthrange(day.year, day.month)[1],
        }
        for day in days
    ]
