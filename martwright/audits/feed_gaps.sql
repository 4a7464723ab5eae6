WITH delivered AS (
    SELECT 'web_sessions' AS table_name, '' AS source, store_name, date FROM web_sessions
    UNION
    SELECT 'ad_costs', source, store_name, date FROM ad_costs
), resumed AS (
    SELECT *, lead(date) OVER (PARTITION BY table_name, source, store_name ORDER BY date) AS next_date
    FROM delivered
)
SELECT table_name, source, store_name, date + 1 AS gap_from, next_date - 1 AS gap_to,
       (next_date - date - 1)::INT AS days
FROM resumed
WHERE next_date > date + 1
