WITH orders_optional AS (
    SELECT * EXCLUDE (row_id, project, entity_id, last_order_id, last_increment_id, created_at,
                      status, store_name, customer_id, ext_type)
    FROM shop_orders
), records(table_name, version_at, fields) AS (
    SELECT 'shop_orders', version_at, to_json(o) FROM orders_optional o
    UNION ALL
    SELECT 'order_items', version_at,
           to_json(struct_pack(parent_group_product_sku, attribute_set, business_group, item_rule_ids))
    FROM order_items
    UNION ALL
    SELECT 'web_sessions', version_at, to_json(struct_pack(session_duration)) FROM web_sessions
    UNION ALL
    SELECT 'ad_costs', version_at, to_json(struct_pack(cost)) FROM ad_costs
    UNION ALL
    SELECT 'affiliate_commissions', version_at, to_json(struct_pack(final_commission))
    FROM affiliate_commissions
), cells AS (
    SELECT *, unnest(json_keys(fields)) AS column_name FROM records
)
SELECT table_name, column_name, strftime(version_at, '%Y%m') AS yearmonth, count(*) AS stored_rows,
       count(nullif(fields ->> column_name, '')) AS filled_rows,
       filled_rows / stored_rows AS filled_share,
       sum(filled_rows) OVER earlier / sum(stored_rows) OVER earlier AS earlier_share
FROM cells
WHERE column_name <> 'version_at'
GROUP BY table_name, column_name, yearmonth
WINDOW earlier AS (
    PARTITION BY table_name, column_name ORDER BY yearmonth
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
