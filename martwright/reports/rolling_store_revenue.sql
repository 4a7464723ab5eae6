-- uses: valued_orders
WITH sales AS (
    SELECT storefront, date, sum(revenue) AS sold FROM valued_orders WHERE NOT is_lost GROUP BY ALL
), days AS (
    SELECT storefront, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales
    GROUP BY storefront
), series AS (
    SELECT storefront AS store_name, date, coalesce(sold, 0)::DECIMAL(18, 2) AS revenue,
           (sum(revenue) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7d,
           (sum(revenue) OVER (by_day ROWS 27 PRECEDING))::DECIMAL(18, 2) AS revenue_28d
    FROM days LEFT JOIN sales USING (storefront, date)
    WINDOW by_day AS (PARTITION BY storefront ORDER BY date)
)
SELECT now.*, earlier.revenue_28d AS revenue_28d_year_ago
FROM series now
LEFT JOIN series earlier ON earlier.store_name = now.store_name AND earlier.date = now.date - 364
