"""Coverage checks for the manually maintained store mapping and rule tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    when,
)

from martwright.functions.money import zero_if_null, safe_divide, total
from martwright.functions.orders import is_lost, revenue, storefront
from martwright.plans.channels import (
    channel_label,
    order_source_detail,
    load_rule_list,
    get_rule_rows,
)
from martwright.plans.orders import get_valid_orders
from martwright.plans.stores import get_view_projects, with_store_group, with_store_view
from martwright.sources import Source, open_sources


def store_mapping_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Map each storefront with orders to its project and flag missing or duplicate mappings."""
    sources = open_sources(spark, source)
    storefronts_df = (
        sources.current("shop_orders")
        .groupBy(storefront().alias("store_name"))
        .agg(count("*").alias("orders"))
    )
    views_df = (
        get_view_projects(sources)
        .groupBy("store_name_filter")
        .agg(count("*").alias("view_rows"), F.min("project").alias("project"))
    )
    view_rows = zero_if_null("view_rows")
    problem = (
        when(col("short_store_name").isNull(), "no_group")
        .when(col("view_name").isNull(), "no_view")
        .when(view_rows == 0, "no_project")
        .when(view_rows > 1, "repeated_view")
    )
    return (
        with_store_view(
            with_store_group(storefronts_df, sources, "short_store_name"), sources
        )
        .join(views_df, "store_name_filter", "left")
        .select(
            "store_name",
            "orders",
            "short_store_name",
            "store_name_filter",
            view_rows.alias("view_rows"),
            "project",
            problem.alias("problem"),
        )
    )


def store_name_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Return unmapped storefronts with their order count, revenue and a suggested name.

    The suggestion is a mapped name that differs only in case and whitespace, or null if none does.
    """
    sources = open_sources(spark, source)
    normalized_name = lower(regexp_replace("store_name", r"[\s\u00A0]", "")).alias(
        "spelling"
    )
    store_groups_df = sources.lookup("store_groups")
    suggestions_df = store_groups_df.groupBy(normalized_name).agg(
        F.min("store_name").alias("suggested_name"),
        min_by("store_group_nm", "store_name").alias("suggested_group"),
    )
    return (
        get_valid_orders(sources)
        .groupBy(storefront().alias("store_name"))
        .agg(count("*").alias("orders"), total(revenue()).alias("revenue"))
        .join(store_groups_df, "store_name", "left_anti")
        .select("*", normalized_name)
        .join(suggestions_df, "spelling", "left")
        .drop("spelling")
    )


def source_rule_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the traffic each channel rule matches and wins, flagging unused and shadowed rules."""
    sources = open_sources(spark, source)
    matching_rule_ids = load_rule_list(sources, "channel").matches(col("source_medium"))
    is_first_match = col("precedence") == 0
    usage_df = (
        sources.current("web_sessions")
        .groupBy("source_medium")
        .agg(F.sum("sessions").alias("sessions"))
        .select(
            "sessions", posexplode(matching_rule_ids).alias("precedence", "rule_id")
        )
        .groupBy("rule_id")
        .agg(
            count("*").alias("values_matched"),
            count_if(is_first_match).alias("values_won"),
            F.sum("sessions").alias("sessions_matched"),
            F.sum(when(is_first_match, col("sessions"))).alias("sessions_won"),
        )
    )
    state = (
        when(col("values_matched") == 0, "unused")
        .when(col("values_won") == 0, "shadowed")
        .otherwise("active")
    )
    rules_df = get_rule_rows(sources, "channel").select("rule_id", "pattern", "label")
    return (
        rules_df.join(usage_df, "rule_id", "left").fillna(0).withColumn("state", state)
    )


def source_attribution_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders by attributed source and channel to show how coupons shift attribution."""
    sources = open_sources(spark, source)
    channel_orders = F.sum("orders").over(Window.partitionBy("channel"))
    return (
        order_source_detail(spark, sources)
        .where(~is_lost())
        .groupBy(
            col("source").alias("order_source"), channel_label(sources).alias("channel")
        )
        .agg(count("*").alias("orders"), total("grand_total").alias("grand_total"))
        .withColumn("channel_share", safe_divide("orders", channel_orders))
    )
