"""Registry of queries by name. Each takes a SparkSession and a source, and returns a DataFrame."""

from martwright.audits.anomalies import session_anomalies
from martwright.audits.commissions import commission_order_audit
from martwright.audits.completeness import source_field_completeness
from martwright.audits.costs import (
    commission_restatement,
    cost_fanout_audit,
    unattached_costs,
)
from martwright.audits.coverage import (
    source_attribution_crosswalk,
    source_rule_coverage,
    store_mapping_coverage,
    store_name_suggestions,
)
from martwright.audits.integrity import mart_key_collisions, orphan_records
from martwright.audits.loads import feed_gaps, feed_settling, source_load_audit
from martwright.audits.reconciliation import (
    mart_refresh_changes,
    marts_revenue_reconciliation,
    order_total_reconciliation,
    shipped_units_reconciliation,
)
from martwright.jobs.export import store_access_export
from martwright.jobs.incremental import (
    channel_day_mart_incremental,
    order_item_mart_incremental,
)
from martwright.jobs.publication import mart_publication_cycle
from martwright.jobs.quarantine import mart_type_violations
from martwright.jobs.refresh import (
    channel_day_mart_refresh,
    compact_web_sessions,
    order_item_mart_refresh,
    traffic_cost_mart_refresh,
)
from martwright.jobs.upsert import order_item_mart_upsert
from martwright.models.customer_value import customer_future_value
from martwright.models.forecast import store_order_forecast
from martwright.models.marketing_mix import marketing_mix_model
from martwright.models.recommendations import product_recommendations
from martwright.models.risk import cancellation_risk_model, return_risk_model
from martwright.models.segments import customer_segments
from martwright.plans.calendar import missing_calendar_days
from martwright.plans.channels import classify_channel, order_source_detail
from martwright.plans.cost_allocation import source_cost_allocation
from martwright.plans.costs import (
    all_channel_costs,
    coupon_partner_cost,
    daily_commission_cost,
    monthly_commission,
    paid_click_cost,
    platform_costs,
)
from martwright.plans.item_economics import item_line_economics
from martwright.plans.item_mart import order_item_mart
from martwright.plans.lines import (
    return_fifo_allocation,
    return_to_shipment_match,
    shipment_return_lines,
)
from martwright.plans.order_charges import item_charge_allocation
from martwright.plans.order_history import (
    order_status_history,
    orders_as_of_month_start,
)
from martwright.plans.orders import current_order_items, current_orders
from martwright.plans.traffic import daily_orders, order_session_stack
from martwright.plans.traffic_mart import traffic_cost_mart
from martwright.reports.backlog import backlog_history, unshipped_backlog
from martwright.reports.customers import (
    customer_cohorts,
    customer_rfm_scores,
    first_touch_value,
)
from martwright.reports.edits import order_edit_changes
from martwright.reports.fulfilment import (
    order_status_flow,
    order_to_shipment_months,
    shipping_lead_time,
)
from martwright.reports.loyalty import multi_touch_revenue, repeat_purchase_curve
from martwright.reports.margin import (
    margin_bridge,
    margin_rollup,
    order_margin_after_marketing,
    top_products_by_margin,
)
from martwright.reports.marketing import (
    channel_return_on_spend,
    spend_response,
    weekly_source_conversion,
)
from martwright.reports.networks import related_order_groups, source_switching_shares
from martwright.reports.products import (
    product_abc_classes,
    product_price_periods,
    products_bought_together,
    return_rate_by_manufacturer,
)
from martwright.reports.promotions import coupon_effectiveness, promo_rule_usage
from martwright.reports.reserves import return_reserve
from martwright.reports.revenue import revenue_change_causes, rolling_store_revenue
from martwright.reports.sketches import (
    approx_distinct_customers,
    approx_frequent_products,
    approx_order_value_quantiles,
)
from martwright.reports.waterfall import price_waterfall
from martwright.streaming.ad_spend import stream_ad_spend
from martwright.streaming.item_mart import stream_order_item_mart
from martwright.streaming.orders import stream_current_orders, stream_daily_orders
from martwright.streaming.shipments import stream_item_shipments, stream_shipped_units

QUERY_GROUPS = {
    "Jobs": (
        order_item_mart_refresh,
        order_item_mart_upsert,
        order_item_mart_incremental,
        mart_publication_cycle,
        traffic_cost_mart_refresh,
        channel_day_mart_refresh,
        channel_day_mart_incremental,
        store_access_export,
        compact_web_sessions,
        mart_type_violations,
    ),
    "Order-item mart": (
        order_item_mart,
        current_orders,
        current_order_items,
        orders_as_of_month_start,
        order_status_history,
        shipment_return_lines,
        item_line_economics,
        item_charge_allocation,
        return_to_shipment_match,
        return_fifo_allocation,
        missing_calendar_days,
    ),
    "Traffic and cost mart": (
        traffic_cost_mart,
        daily_orders,
        order_session_stack,
        classify_channel,
        order_source_detail,
        monthly_commission,
        daily_commission_cost,
        coupon_partner_cost,
        paid_click_cost,
        platform_costs,
        all_channel_costs,
        source_cost_allocation,
    ),
    "Streams": (
        stream_order_item_mart,
        stream_current_orders,
        stream_daily_orders,
        stream_shipped_units,
        stream_item_shipments,
        stream_ad_spend,
    ),
    "Audits": (
        source_load_audit,
        source_field_completeness,
        feed_gaps,
        feed_settling,
        session_anomalies,
        orphan_records,
        mart_key_collisions,
        shipped_units_reconciliation,
        order_total_reconciliation,
        marts_revenue_reconciliation,
        mart_refresh_changes,
        unattached_costs,
        cost_fanout_audit,
        commission_restatement,
        commission_order_audit,
        store_mapping_coverage,
        store_name_suggestions,
        source_rule_coverage,
        source_attribution_crosswalk,
    ),
    "Reports": (
        margin_rollup,
        top_products_by_margin,
        margin_bridge,
        price_waterfall,
        order_margin_after_marketing,
        product_abc_classes,
        return_rate_by_manufacturer,
        return_reserve,
        product_price_periods,
        products_bought_together,
        unshipped_backlog,
        backlog_history,
        shipping_lead_time,
        order_to_shipment_months,
        order_status_flow,
        order_edit_changes,
        promo_rule_usage,
        coupon_effectiveness,
        channel_return_on_spend,
        weekly_source_conversion,
        spend_response,
        rolling_store_revenue,
        revenue_change_causes,
        customer_cohorts,
        first_touch_value,
        customer_rfm_scores,
        repeat_purchase_curve,
        multi_touch_revenue,
        related_order_groups,
        source_switching_shares,
        approx_distinct_customers,
        approx_order_value_quantiles,
        approx_frequent_products,
    ),
    "Models": (
        return_risk_model,
        cancellation_risk_model,
        store_order_forecast,
        customer_segments,
        customer_future_value,
        product_recommendations,
        marketing_mix_model,
    ),
}

QUERIES = {query.__name__: query for group in QUERY_GROUPS.values() for query in group}
