"""Graph reports on related orders and customer transitions between traffic sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, substr

from martwright.functions.orders import source_medium
from martwright.operators.components import connected_components
from martwright.operators.random_walk import compute_stationary_distribution
from martwright.operators.running import last_before, add_running_measures
from martwright.operators.skew import skew_safe_join
from martwright.operators.unions import union_by_name
from martwright.plans.orders import PURCHASE_ORDER, busy_customers, customer_orders
from martwright.sources import ORDER_KEY, Source, Sources, open_sources
from martwright.storage import materialize

_ORDER_NUMBER_KEY = ["last_increment_id", "project"]


def related_order_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders into connected components linked by edits and follow-ups.

    Each group is identified by its minimum order id. Edges never cross projects.
    """
    sources = open_sources(spark, source)
    orders = materialize(
        sources.current("shop_orders").select(
            *ORDER_KEY, "last_order_id", "last_increment_id"
        )
    )
    links = union_by_name(
        _build_edit_edges(orders), _build_follow_up_edges(orders, sources)
    )
    edges = links.select(
        _node_id("entity_id").alias("one"), _node_id("linked_id").alias("other")
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").count()
    order_groups = skew_safe_join(components, component_sizes, ["component"])

    min_order_id = substr("component", length("node") - length("entity_id") + 1)
    return (
        orders.withColumn("node", _node_id("entity_id"))
        .join(order_groups, "node", "left")
        .select(
            "project",
            "entity_id",
            coalesce(min_order_id, "entity_id").alias("group_id"),
            coalesce("count", lit(1)).alias("group_size"),
        )
    )


def _node_id(order_id_col: str) -> Column:
    """Build a unique node id that preserves the sort order of order ids within a project."""
    return concat_ws(":", length("project"), "project", order_id_col)


def _build_edit_edges(orders: DataFrame) -> DataFrame:
    """Build an edge from each edited order to its latest revision, if that revision exists."""
    edited = orders.where(col("last_order_id") != col("entity_id")).select(
        *ORDER_KEY, col("last_order_id").alias("linked_id")
    )
    revisions = orders.select(col("entity_id").alias("linked_id"), "project")
    return skew_safe_join(edited, revisions, revisions.columns, "left_semi")


def _build_follow_up_edges(orders: DataFrame, sources: Sources) -> DataFrame:
    """Connect orders that reference a public order number to the orders with that number.

    Both sides link to a single anchor order, which avoids a many-to-many join.
    """
    references = materialize(
        sources.current("order_items")
        .where(col("related_order_increment_id") != "")
        .select(
            col("order_id").alias("entity_id"),
            col("related_order_increment_id").alias("last_increment_id"),
            "project",
        )
        .distinct()
    )
    follow_ups = skew_safe_join(
        references, orders.select(*ORDER_KEY), ORDER_KEY, "left_semi"
    )
    anchors = (
        orders.groupBy(*_ORDER_NUMBER_KEY)
        .agg(F.min("entity_id").alias("linked_id"))
        .join(
            follow_ups.select(*_ORDER_NUMBER_KEY).distinct(),
            _ORDER_NUMBER_KEY,
            "left_semi",
        )
    )
    candidates = union_by_name(follow_ups, orders.select(*follow_ups.columns))
    return skew_safe_join(candidates, anchors, _ORDER_NUMBER_KEY).select(
        *ORDER_KEY, "linked_id"
    )


def source_switching_shares(
    spark: SparkSession, source: Source, follow: float = 0.85
) -> DataFrame:
    """Estimate each traffic source's steady-state share of repeat orders with a Markov chain.

    Each pair of a customer's consecutive source-tagged orders is a transition. `follow` is the
    damping factor: the probability of following an observed transition rather than jumping to
    a random source.
    """
    sources = open_sources(spark, source)
    tagged = (
        customer_orders(sources)
        .select("customer_id", *PURCHASE_ORDER, source_medium().alias("target"))
        .where(col("target").isNotNull())
    )
    measures = {"origin": last_before(col("target"))}
    transitions = (
        add_running_measures(
            tagged, ["customer_id"], PURCHASE_ORDER, measures, busy_customers(sources)
        )
        .where(col("origin").isNotNull())
        .groupBy("origin", "target")
        .count()
    )
    return compute_stationary_distribution(transitions, follow).withColumnRenamed(
        "node", "source_medium"
    )
