-- uses: classified_traffic, all_channel_costs
WITH traffic AS (
    SELECT short_store_name AS store_group, date, channel,
           count(*) FILTER (store_name IS NULL) AS session_rows,
           sum(orders)::BIGINT AS true_orders, sum(sessions)::BIGINT AS true_sessions
    FROM classified_traffic
    GROUP BY ALL
), spent AS (
    SELECT store_name AS store_group, date, lower(source) AS channel, count(*) AS cost_rows,
           coalesce(sum(cost), 0)::DECIMAL(18, 4) AS true_cost
    FROM all_channel_costs
    GROUP BY ALL
)
SELECT store_group, date, channel, cost_rows, session_rows,
       true_cost, (true_cost * session_rows)::DECIMAL(18, 4) AS reported_cost,
       true_orders, true_orders * cost_rows AS reported_orders,
       true_sessions, true_sessions * cost_rows AS reported_sessions
FROM traffic JOIN spent USING (store_group, date, channel)
WHERE cost_rows > 1 OR session_rows > 1
