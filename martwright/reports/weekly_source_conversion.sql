-- uses: valued_orders, latest_sessions
WITH entries AS (
    SELECT store_group, date, source_medium, 1 AS placed, 0 AS visits, 0 AS pages
    FROM valued_orders
    WHERE NOT is_lost AND store_group IS NOT NULL
    UNION ALL
    SELECT store_name, date, source_medium, 0, sessions, pageviews FROM latest_sessions
)
SELECT store_group, yearweek, source_medium, sum(placed)::BIGINT AS orders,
       sum(visits)::BIGINT AS sessions, sum(pages)::BIGINT AS pageviews,
       orders / nullif(sessions, 0) AS conversion, pageviews / nullif(sessions, 0) AS pages_per_session
FROM entries JOIN calendar_days USING (date)
WHERE date >= DATE '2020-01-01'
GROUP BY store_group, yearweek, source_medium
