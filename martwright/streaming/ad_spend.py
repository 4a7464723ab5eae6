"""Month-to-date advertising spend from the stream of partial and restated daily metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.dates import month_start
from martwright.functions.money import zero_if_null
from martwright.operators.unions import union_by_name
from martwright.operators.versions import VERSION_ORDER, get_latest_versions
from martwright.sources import TABLES
from martwright.storage import StoredTable, new_folder
from martwright.storage.ranges import month_range_expr
from martwright.streaming.runner import AVAILABLE_NOW, Pace, run_stream, stream_sources

_FEED_MONTH_KEY = ["store_name", "source", "month"]
_SPEND_DDL = """
    source string, store_name string, date date, clicks bigint, cost decimal(18,2),
    month_clicks bigint, month_cost decimal(18,2),
    month date, version_at timestamp_ntz, row_id bigint
"""


def stream_ad_spend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily and month-to-date spend per platform and store, and return the table.

    A restated or late-arriving day affects all later days in its month, so each batch rewrites
    the affected months. Rows retain their version columns, so no separate state table is needed.
    """
    ad_costs = stream_sources(spark, source, pace).stored("ad_costs")
    ad_costs = ad_costs.withColumns(
        {"month": month_start("date"), "cost": zero_if_null("cost")}
    )
    target = target or new_folder(spark, "ad_spend")
    schema = StructType.fromDDL(_SPEND_DDL)
    spend = StoredTable.create_if_missing(
        spark, target, schema, _FEED_MONTH_KEY, range_by=month_range_expr("month")
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        spend.rewrite(
            batch,
            lambda existing: _compute_month_to_date(union_by_name(existing, batch)),
        )

    run_stream(ad_costs, spend, process_batch, pace)
    return spend.read().drop("month", *VERSION_ORDER)


def _compute_month_to_date(ad_costs: DataFrame) -> DataFrame:
    mtd_window = Window.partitionBy(*_FEED_MONTH_KEY).orderBy("date")
    return get_latest_versions(ad_costs, TABLES["ad_costs"].key).withColumns(
        {f"month_{name}": F.sum(name).over(mtd_window) for name in ("clicks", "cost")}
    )
