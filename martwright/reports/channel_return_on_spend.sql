-- uses: channel_day_mart
WITH months AS (
    SELECT store_group, strftime(date, '%Y%m') AS yearmonth, channel,
           sum(orders)::BIGINT AS orders, sum(grand_total)::DECIMAL(18, 2) AS revenue,
           sum(sessions)::BIGINT AS sessions, sum(clicks)::BIGINT AS clicks,
           sum(cost)::DECIMAL(18, 4) AS cost
    FROM channel_day_mart
    WHERE date BETWEEN DATE '2020-01-01' AND DATE '2022-03-21'
    GROUP BY ALL
)
SELECT *, cost / nullif(clicks, 0) AS cost_per_click, cost / nullif(orders, 0) AS cost_per_order,
       revenue / cost AS return_on_spend,
       (row_number() OVER (PARTITION BY store_group, yearmonth ORDER BY cost DESC, channel))::INT AS rank
FROM months
WHERE cost > 0
