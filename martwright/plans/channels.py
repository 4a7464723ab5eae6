"""Traffic channel classification and order source attribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part, to_date, when

from martwright.functions.money import MONEY
from martwright.functions.orders import (
    SOURCE_MEDIUM_SEPARATOR,
    has_partner_coupon,
    net_total,
    source_medium,
)
from martwright.operators.rules import RuleList
from martwright.plans.stores import UNASSIGNED, get_orders_with_store_group, is_marketed
from martwright.sources import Source, Sources, open_sources

COUPON_PARTNER = "Get4Click"


def get_rule_rows(sources: Sources, rule_set: str) -> DataFrame:
    """Return a rule set's rows: 'channel' for traffic classification, 'order' for attribution."""
    return sources.stored("source_rules").where(col("rule_set") == rule_set)


def load_rule_list(sources: Sources, rule_set: str) -> RuleList:
    return RuleList.from_table(get_rule_rows(sources, rule_set))


def channel_label(sources: Sources) -> Column:
    """Return the channel for the `source_medium` column, preserving the rule label's case."""
    return load_rule_list(sources, "channel").label(col("source_medium"), UNASSIGNED)


def split_source_medium() -> dict[str, Column]:
    """Split `source_medium` into UTM source and medium; a missing medium is an empty string."""
    separator = lit(SOURCE_MEDIUM_SEPARATOR)
    return {
        "utm_source": split_part("source_medium", separator, lit(1)),
        "utm_medium": split_part("source_medium", separator, lit(2)),
    }


def classify_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct stored source/medium with its parts, first matching rule and channel."""
    sources = open_sources(spark, source)
    session_values = sources.stored("web_sessions").select("source_medium")
    order_values = sources.stored("shop_orders").select(
        source_medium().alias("source_medium")
    )
    rules = load_rule_list(sources, "channel")
    value = col("source_medium")
    return (
        session_values.unionByName(order_values)
        .distinct()
        .withColumns(split_source_medium())
        .withColumns(
            {"rule_id": rules.winner(value), "source": rules.label(value, UNASSIGNED)}
        )
    )


def order_source_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders of marketed stores with their net total and attributed source.

    Partner coupons take precedence over UTM tags.
    """
    sources = open_sources(spark, source)
    source_from_tags = load_rule_list(sources, "order").label(
        col("source_medium"), UNASSIGNED
    )
    date_cols = ("created_at", "shipment_created_at", "rma_created_at")
    return (
        get_orders_with_store_group(sources)
        .where(is_marketed())
        .withColumn("source_medium", source_medium())
        .select(
            "project",
            "entity_id",
            "status",
            col("store_group").alias("store_name"),
            "last_increment_id",
            *(to_date(name).alias(name) for name in date_cols),
            net_total().cast(MONEY).alias("grand_total"),
            "source_medium",
            when(has_partner_coupon(), COUPON_PARTNER)
            .otherwise(source_from_tags)
            .alias("source"),
        )
    )
