-- uses: valued_orders, classify_channel, channel_day_mart, order_item_mart
WITH earned AS (
    SELECT project, order_id, sum(margin_rub) AS realized
    FROM order_item_mart
    WHERE shipment_type <> 'w/o shipment'
    GROUP BY ALL
)
SELECT o.project, o.entity_id, d.store_group, d.date, d.channel,
       coalesce(realized, 0)::DECIMAL(18, 2) AS margin,
       (((d.cost * 10000::BIGINT)::BIGINT // d.orders) * 0.0001)::DECIMAL(18, 4) AS marketing_cost,
       (margin - marketing_cost)::DECIMAL(18, 4) AS net_margin
FROM valued_orders o
JOIN classify_channel c ON c.source_medium IS NOT DISTINCT FROM o.source_medium
JOIN channel_day_mart d
    ON d.store_group IS NOT DISTINCT FROM o.store_group AND d.date = o.date AND d.channel = lower(c.source)
LEFT JOIN earned e ON e.project = o.project AND e.order_id = o.entity_id
WHERE NOT is_lost AND year(o.date) >= 2020
