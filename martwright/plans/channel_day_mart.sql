-- uses: classified_traffic, all_channel_costs
WITH entries AS (
    SELECT short_store_name AS store_group, date, channel, orders, orders_shipped, grand_total, sessions
    FROM classified_traffic
    UNION ALL BY NAME
    SELECT store_name AS store_group, date, lower(source) AS channel, clicks, cost
    FROM all_channel_costs
)
SELECT store_group, date, channel,
       coalesce(sum(orders), 0)::BIGINT AS orders,
       coalesce(sum(orders_shipped), 0)::BIGINT AS orders_shipped,
       coalesce(sum(grand_total), 0)::DECIMAL(18, 2) AS grand_total,
       coalesce(sum(sessions), 0)::BIGINT AS sessions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(cost), 0)::DECIMAL(18, 4) AS cost
FROM entries
GROUP BY store_group, date, channel
