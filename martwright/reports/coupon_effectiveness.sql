-- uses: valued_orders, customer_orders
SELECT lower(trim(o.coupon_code, ' ')) AS coupon, count(*) AS orders,
       count(*) FILTER (o.is_lost) AS lost_orders,
       count(*) FILTER (order_number = 1) AS first_orders,
       coalesce(sum(o.discount_amount) FILTER (NOT o.is_lost), 0)::DECIMAL(18, 2) AS discount,
       coalesce(sum(o.revenue) FILTER (NOT o.is_lost), 0)::DECIMAL(18, 2) AS revenue
FROM valued_orders o LEFT JOIN customer_orders USING (project, entity_id)
WHERE coupon <> ''
GROUP BY coupon
