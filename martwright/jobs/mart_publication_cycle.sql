WITH refreshes AS (
    SELECT TIMESTAMP '2022-03-21 21:00' + nth * INTERVAL 3 HOUR AS run_at,
           if(nth < 4, run_at, TIMESTAMP 'infinity') AS cutoff,
           least(nth + 1, 2)::INTEGER AS stored_copies
    FROM range(5) numbers(nth)
), published AS (
    SELECT run_at, mart.*
    FROM refreshes, LATERAL (
        WITH shop_orders AS (FROM main.shop_orders WHERE version_at < cutoff),
             order_items AS (FROM main.order_items WHERE version_at < cutoff),
             shipment_items AS (FROM main.shipment_items WHERE created_at < cutoff),
             return_items AS (FROM main.return_items WHERE created_at < cutoff)
        SELECT (project, order_id) AS order_key, grand_total, margin_rub
        FROM (${order_item_mart})
    ) mart
)
SELECT run_at, count(order_key) AS mart_rows, count(DISTINCT order_key) AS orders,
       coalesce(sum(grand_total), 0)::DECIMAL(18, 2) AS grand_total,
       coalesce(sum(margin_rub), 0)::DECIMAL(18, 2) AS margin_rub,
       if(mart_rows > 0, run_at::DATE, NULL) AS updated_at, stored_copies
FROM refreshes LEFT JOIN published USING (run_at)
GROUP BY run_at, stored_copies
