-- uses: platform_costs
SELECT source, store_name, date, clicks, coalesce(cost, 0)::DECIMAL(18, 2) AS cost,
       (sum(clicks) OVER so_far)::BIGINT AS month_clicks,
       coalesce(sum(cost) OVER so_far, 0)::DECIMAL(18, 2) AS month_cost
FROM platform_costs
WINDOW so_far AS (PARTITION BY source, store_name, date_trunc('month', date) ORDER BY date)
