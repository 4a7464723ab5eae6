-- uses: platform_costs, daily_commission_cost
-- The cost rows of the channels that send visitors.
FROM platform_costs
UNION ALL
SELECT 'Addigital', store_name, date, sessions, (5 * sessions)::DECIMAL(18, 4)
FROM web_sessions
WHERE contains(source_medium, 'addigital')
UNION ALL
SELECT 'Advcake', store_name, date, clicks, cost FROM daily_commission_cost
