-- uses: order_item_mart
SELECT store_name, count(*) AS mart_rows, count(DISTINCT (project, order_id)) AS orders,
       sum(grand_total)::DECIMAL(18, 2) AS grand_total, sum(margin_rub)::DECIMAL(18, 2) AS margin_rub,
       min(order_created_at) AS first_day, max(order_created_at) AS last_day
FROM order_item_mart
GROUP BY store_name
