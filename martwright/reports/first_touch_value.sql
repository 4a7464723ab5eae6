-- uses: customer_orders, classify_channel
SELECT c.source AS channel, strftime(opening.date, '%Y%m') AS cohort,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (o.order_number = 2) AS repeat_customers,
       count(*) AS orders, sum(o.revenue)::DECIMAL(18, 2) AS revenue
FROM customer_orders o
JOIN customer_orders opening USING (customer_id)
JOIN classify_channel c ON c.source_medium IS NOT DISTINCT FROM opening.source_medium
WHERE opening.order_number = 1 AND o.created_at < opening.created_at + INTERVAL 365 DAY
GROUP BY ALL
