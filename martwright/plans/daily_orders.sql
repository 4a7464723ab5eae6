-- uses: valued_orders
SELECT storefront AS store_name, date, source_medium,
       count(*) AS orders,
       count(shipment_created_at) AS orders_shipped,
       sum(revenue)::DECIMAL(18, 2) AS grand_total,
       sum(if(shipment_created_at IS NULL, 0, revenue))::DECIMAL(18, 2) AS grand_total_shipped
FROM valued_orders
WHERE NOT is_lost AND year(date) >= 2020
GROUP BY storefront, date, source_medium
