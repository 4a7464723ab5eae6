"""Tests that compare sketch-based estimates with exact results."""

from math import ceil, floor

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from martwright.reports.sketches import (
    approx_distinct_customers,
    approx_frequent_products,
    approx_order_value_quantiles,
)
from martwright.sources import Sources
from martwright.storage import StoredTable
from tests.support.compare import run_reference_sql, rows, to_tuples


@pytest.fixture(params=["large_sample", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_customer_estimates_are_within_five_percent(spark, folder, target):
    exact_sql = """
        SELECT storefront, strftime(date, '%Y%m') AS month, count(*), count(DISTINCT customer_id)
        FROM defined GROUP BY ROLLUP (storefront, month) ORDER BY ALL NULLS FIRST
    """
    expected = [
        (store, month, order_count, pytest.approx(customer_count, rel=0.05, abs=2))
        for store, month, order_count, customer_count in to_tuples(
            run_reference_sql(folder, "customer_orders", exact_sql)
        )
    ]
    result_df = approx_distinct_customers(spark, folder, target)
    assert rows(result_df.drop("level")) == expected
    assert (
        StoredTable(spark, target).read().count()
        == result_df.where("level = 2").count()
    )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact_sql = """
        SELECT project, year(date) || 'Q' || quarter(date), list(revenue ORDER BY revenue)
        FROM defined WHERE NOT is_lost GROUP BY ALL
    """
    revenues = {
        (p, q): values
        for p, q, values in to_tuples(
            run_reference_sql(folder, "valued_orders", exact_sql)
        )
    }
    result_rows = approx_order_value_quantiles(spark, folder).collect()
    for project, quarter, order_count, *estimates in result_rows:
        values = revenues.pop((project, quarter))
        assert order_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = floor((quantile - 0.01) * order_count)
            max_rank = ceil((quantile + 0.01) * order_count)
            assert (
                values[max(min_rank - 1, 0)]
                <= estimate
                <= values[min(max_rank, order_count - 1)]
            )
    assert not revenues


def test_reports_all_frequent_products_and_excludes_rare_products(spark, folder):
    exact_sql = """
        SELECT project, product_id, count(*), (sum(count(*)) OVER (PARTITION BY project))::BIGINT
        FROM defined GROUP BY project, product_id
    """
    estimates = {
        row[:2]: row[2:] for row in rows(approx_frequent_products(spark, folder))
    }
    for project, product, item_count, total_items in to_tuples(
        run_reference_sql(folder, "items_in_force", exact_sql)
    ):
        if estimate := estimates.pop((project, product), None):
            assert item_count >= 0.0025 * total_items
            assert estimate == (
                pytest.approx(item_count, abs=0.0025 * total_items),
                total_items,
            )
        else:
            assert item_count < 0.005 * total_items
    assert not estimates


def test_detects_product_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, shop
):
    shop.item()
    item_id = col("order_item_id")
    items_df = (
        Sources.from_folder(spark, shop.deliver())
        .stored("order_items")
        .withColumn("order_item_id", explode(sequence(lit(1), lit(100_000))))
        .withColumn("product_id", when(item_id <= 500, 0).otherwise(item_id))
    )
    result_df = approx_frequent_products(
        spark, Sources.from_frames({"order_items": items_df})
    )
    assert rows(result_df) == [("core", "0", pytest.approx(500, abs=250), 100_000)]
