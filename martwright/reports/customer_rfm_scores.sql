-- uses: customer_orders
WITH customers AS (
    SELECT customer_id, (DATE '2022-03-22' - max(date))::INT AS recency_days, count(*) AS orders,
           sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM customer_orders
    WHERE date < DATE '2022-03-22'
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM customers
