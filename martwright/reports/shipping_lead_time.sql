-- uses: current_orders
WITH groups AS (
    SELECT shipping_method, strftime(created_at + INTERVAL 3 HOUR, '%Y%m') AS yearmonth,
           count(*) AS orders,
           list_sort(list((epoch_us(shipment_created_at) - epoch_us(created_at)) // 60000000)) AS minutes,
           count(*) FILTER ((shipment_created_at + INTERVAL 3 HOUR)::DATE > delivery_date) AS late_orders
    FROM current_orders
    WHERE shipment_created_at >= created_at
    GROUP BY ALL
)
SELECT shipping_method, yearmonth, orders, minutes[(orders + 1) // 2] AS median_minutes,
       minutes[(9 * orders + 9) // 10] AS p90_minutes, minutes[orders] AS max_minutes, late_orders
FROM groups
