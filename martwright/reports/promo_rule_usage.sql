-- uses: items_in_force, valued_orders
WITH pieces AS (
    SELECT i.project, order_item_id, order_id, row_total, row_total_with_discount,
           unnest(string_split(concat(item_rule_ids, ',', rule_ids), ',')) AS piece
    FROM items_in_force i JOIN valued_orders o ON o.project = i.project AND o.entity_id = i.order_id
    WHERE NOT is_lost
), uses AS (
    SELECT DISTINCT * EXCLUDE (piece), trim(piece, ' ') AS promotion FROM pieces WHERE promotion <> ''
)
SELECT project, promotion, count(*) AS item_count, count(DISTINCT order_id) AS orders,
       count(*) FILTER (promotions = 1) AS sole_items,
       sum(row_total_with_discount)::DECIMAL(18, 2) AS revenue,
       sum(row_total - row_total_with_discount)::DECIMAL(18, 2) AS discount
FROM (SELECT *, count(*) OVER (PARTITION BY project, order_item_id) AS promotions FROM uses)
GROUP BY project, promotion
