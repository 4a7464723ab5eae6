-- uses: valued_orders
-- Kept orders of known customers, numbered per customer.
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at, row_id) AS order_number
FROM valued_orders
WHERE NOT is_lost AND customer_id <> '0'
