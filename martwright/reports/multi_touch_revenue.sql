-- uses: customer_orders, classify_channel
SELECT c.source AS channel, count(*) FILTER (sale.order_number = touch.order_number) AS orders,
       sum(if(sale.order_number = touch.order_number, sale.revenue, 0))::DECIMAL(18, 2) AS last_touch,
       sum(if(touch.order_number = 1, sale.revenue, 0))::DECIMAL(18, 2) AS first_touch,
       sum(sale.revenue / sale.order_number) AS linear
FROM customer_orders touch
JOIN customer_orders sale USING (customer_id)
JOIN classify_channel c ON c.source_medium IS NOT DISTINCT FROM touch.source_medium
WHERE touch.order_number <= sale.order_number
GROUP BY c.source
