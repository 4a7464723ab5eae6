-- uses: valued_orders
SELECT store_group AS store_name, date, 0::BIGINT AS clicks,
       sum(if(is_lost, 0, trunc(net_total * if(store_group = 'Purina', 6, 4)) * 0.01))::DECIMAL(18, 2) AS cost
FROM valued_orders
WHERE is_marketed AND has_partner_coupon
GROUP BY store_group, date
