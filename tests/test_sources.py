"""Tests for loading source tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from martwright.operators.conform import MissingColumnsError
from martwright.sources import TABLES, Sources
from tests.support.compare import rows


def test_declared_schemas_match_sample_files(spark, sample):
    for name, table in TABLES.items():
        actual = spark.read.parquet(f"{sample}/{name}.parquet").schema
        assert {f.name: f.dataType for f in actual} == {
            f.name: f.dataType for f in table.schema
        }


def test_schema_validation_raises_on_missing_column(spark, sample, tmp_path):
    costs = pq.read_table(f"{sample}/ad_costs.parquet")
    pq.write_table(costs.drop_columns("cost"), tmp_path / "ad_costs.parquet")
    with pytest.raises(MissingColumnsError, match="lacks the columns cost"):
        Sources.from_folder(spark, str(tmp_path), verify=True).stored("ad_costs")


def test_sources_ignore_files_added_during_job(spark, shop):
    shop.order(1)
    sources = Sources.from_folder(spark, shop.deliver())
    assert sources.stored("shop_orders").count() == 1
    shop.order(2)
    shop.deliver()
    assert sources.current("shop_orders").count() == 1


def test_before_and_since_split_rows_at_midnight(spark, shop):
    shop.order(1, version_at="2022-02-21 23:59:59.999999")
    shop.order(2, version_at="2022-02-22 00:00")
    sources = Sources.from_folder(spark, shop.deliver())
    cutoff = date(2022, 2, 22)
    assert rows(sources.before(cutoff).stored("shop_orders"), "entity_id") == [("1",)]
    assert rows(sources.since(cutoff).stored("shop_orders"), "entity_id") == [("2",)]
