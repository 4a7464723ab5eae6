WITH stored AS (
    SELECT 'shop_orders' AS table_name, [project, entity_id] AS record, row_id, version_at
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', [project, order_item_id], row_id, version_at FROM order_items
    UNION ALL
    SELECT 'web_sessions', [store_name, date::VARCHAR, source_medium], row_id, version_at
    FROM web_sessions
    UNION ALL
    SELECT 'ad_costs', [source, store_name, date::VARCHAR], row_id, version_at FROM ad_costs
    UNION ALL
    SELECT 'affiliate_commissions', [commission_id::VARCHAR], row_id, version_at
    FROM affiliate_commissions
), compared AS (
    SELECT *,
           version_at < max(version_at) OVER (PARTITION BY table_name, record ORDER BY row_id) AS is_late,
           version_at = max(version_at) OVER (PARTITION BY table_name, record)
               AND row_id < max(row_id) OVER (PARTITION BY table_name, record, version_at) AS is_tied
    FROM stored
), tables(table_name) AS (
    VALUES ('shop_orders'), ('order_items'), ('web_sessions'), ('ad_costs'), ('affiliate_commissions')
)
SELECT table_name, count(row_id) AS stored_rows, count(DISTINCT record) AS records,
       stored_rows - count(DISTINCT row_id) AS repeated_rows,
       count(DISTINCT row_id) - records AS superseded_rows,
       count(DISTINCT record) FILTER (is_tied) AS tied_records,
       count(DISTINCT row_id) FILTER (is_late) AS late_rows,
       max(version_at) AS newest_version_at
FROM tables LEFT JOIN compared USING (table_name)
GROUP BY table_name
