-- uses: latest_sessions
WITH paid AS (
    SELECT store_name, date, source_medium, sessions AS of_stored, 0 AS of_current FROM web_sessions
    UNION ALL
    SELECT store_name, date, source_medium, 0, sessions FROM latest_sessions
)
SELECT store_name, date,
       sum(of_stored)::BIGINT AS clicks, (5 * clicks)::DECIMAL(18, 2) AS cost,
       sum(of_current)::BIGINT AS current_clicks, (5 * current_clicks)::DECIMAL(18, 2) AS current_cost,
       (cost - current_cost)::DECIMAL(18, 2) AS overcharge
FROM paid
WHERE contains(source_medium, 'addigital')
GROUP BY store_name, date
