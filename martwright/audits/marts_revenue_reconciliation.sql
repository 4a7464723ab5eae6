-- uses: daily_orders, order_item_mart
WITH by_order AS (
    SELECT store_name, date, sum(grand_total) AS ordered FROM daily_orders GROUP BY ALL
), by_item AS (
    SELECT store_name, order_created_at AS date, sum(grand_total) AS earned,
           sum(grand_total) FILTER (shipment_type = 'rma') AS given_back
    FROM order_item_mart
    WHERE year(order_created_at) >= 2020 AND status NOT IN ('canceled', 'closed')
    GROUP BY ALL
)
SELECT store_name, date,
       coalesce(ordered, 0)::DECIMAL(18, 2) AS order_revenue,
       coalesce(earned, 0)::DECIMAL(18, 2) AS item_revenue,
       coalesce(given_back, 0)::DECIMAL(18, 2) AS returned_revenue,
       (order_revenue - item_revenue)::DECIMAL(18, 2) AS gap
FROM by_order FULL JOIN by_item USING (store_name, date)
