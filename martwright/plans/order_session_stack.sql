-- uses: daily_orders, latest_sessions
SELECT store_name, store_group_nm AS short_store_name, date, source_medium,
       orders, orders_shipped, grand_total, grand_total_shipped,
       0 AS sessions, 0 AS users, 0 AS new_users, 0 AS pageviews, 0 AS session_duration
FROM daily_orders LEFT JOIN store_groups USING (store_name)
UNION ALL
SELECT NULL, store_name, date, source_medium, 0, 0, 0, 0,
       sessions, users, new_users, pageviews, session_duration
FROM latest_sessions
