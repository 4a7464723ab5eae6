"""Completeness checks for nullable source columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from martwright.functions.dates import yearmonth
from martwright.functions.money import safe_divide
from martwright.operators.unions import union_by_name
from martwright.sources import TABLES, Source, open_sources
from martwright.sources.tables import SourceTable


def source_field_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each nullable source column's monthly fill rate with that of all earlier months.

    A broken export fails silently: rows arrive without tags or amounts, and revenue is attributed
    to the catch-all channel. This shows up as a fill rate far below the historical rate.
    """
    sources = open_sources(spark, source)
    tables = [table for table in TABLES.values() if _nullable_columns(table)]
    # Each window partition has one row per month.
    prior_months_window = (
        Window.partitionBy("table_name", "column_name")
        .orderBy("yearmonth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_columns = ("filled_rows", "stored_rows")
    return union_by_name(
        *(
            _count_populated_by_month(sources.stored(table.name), table)
            for table in tables
        )
    ).withColumns(
        {
            "filled_share": safe_divide(*count_columns),
            "earlier_share": safe_divide(
                *(F.sum(name).over(prior_months_window) for name in count_columns)
            ),
        }
    )


def _nullable_columns(table: SourceTable) -> list[str]:
    return [field.name for field in table.schema if field.nullable]


def _count_populated_by_month(df: DataFrame, table: SourceTable) -> DataFrame:
    columns = _nullable_columns(table)
    return (
        df.replace("", None, columns)
        .groupBy(yearmonth(table.time_column).alias("yearmonth"))
        .agg(
            count("*").alias("stored_rows"),
            *(count(name).alias(name) for name in columns)
        )
        .unpivot(["yearmonth", "stored_rows"], columns, "column_name", "filled_rows")
        .withColumn("table_name", lit(table.name))
        .select("table_name", "column_name", "yearmonth", "stored_rows", "filled_rows")
    )
