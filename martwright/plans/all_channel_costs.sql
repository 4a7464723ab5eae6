-- uses: traffic_costs, coupon_partner_cost
FROM traffic_costs
UNION ALL
SELECT 'Get4Click', store_name, date, clicks, cost::DECIMAL(18, 4) FROM coupon_partner_cost
