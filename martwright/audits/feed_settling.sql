WITH versions AS (
    SELECT 'web_sessions' AS table_name, store_name, date, source_medium AS source,
           version_at, row_id, sessions::DECIMAL(18, 2) AS figure
    FROM web_sessions
    UNION ALL
    SELECT 'ad_costs', store_name, date, source, version_at, row_id, coalesce(cost, 0) FROM ad_costs
), day_ends AS (
    SELECT table_name, (version_at::DATE - date)::INT AS days_after,
           last(figure ORDER BY version_at, row_id) AS stated,
           lag(stated) OVER (
               PARTITION BY table_name, store_name, date, source ORDER BY days_after) AS before
    FROM versions
    GROUP BY table_name, store_name, date, source, days_after
)
SELECT table_name, days_after, count(*) FILTER (before IS NULL) AS new_records,
       count(*) FILTER (stated <> before) AS changed_records,
       sum(stated - coalesce(before, 0))::DECIMAL(18, 2) AS restated,
       sum(restated) OVER (PARTITION BY table_name ORDER BY days_after)
           / nullif(sum(restated) OVER (PARTITION BY table_name), 0) AS completeness
FROM day_ends
GROUP BY table_name, days_after
