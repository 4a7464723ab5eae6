-- uses: customer_orders
WITH cells AS (
    SELECT strftime(opening.date, '%Y%m') AS cohort,
           date_diff('month', opening.date, o.date)::INT AS months_since,
           count(DISTINCT customer_id) AS customers, count(*) AS orders,
           sum(o.revenue)::DECIMAL(18, 2) AS revenue
    FROM customer_orders o JOIN customer_orders opening USING (customer_id)
    WHERE opening.order_number = 1
    GROUP BY ALL
)
SELECT cells.*, cells.customers / start.customers AS retention
FROM cells JOIN cells start ON start.cohort = cells.cohort AND start.months_since = 0
