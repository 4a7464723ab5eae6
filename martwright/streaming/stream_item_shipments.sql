WITH items AS (
    SELECT project, order_item_id, min(created_at) AS ordered_at FROM order_items GROUP BY ALL
)
SELECT project, order_item_id, ordered_at,
       min(created_at) FILTER (
           type = 0 AND created_at BETWEEN ordered_at AND ordered_at + INTERVAL 168 HOUR
       ) AS first_shipped_at,
       first_shipped_at IS NOT NULL AS on_time
FROM items LEFT JOIN shipment_items USING (project, order_item_id)
GROUP BY project, order_item_id, ordered_at
