-- uses: latest_items, items_in_force, stored_lines
WITH orderless AS (
    FROM items_in_force i
    ANTI JOIN shop_orders o ON o.project = i.project AND o.entity_id = i.order_id
)
SELECT 'item_without_order' AS kind, project, order_item_id AS record_id, count(*) AS stored_rows
FROM order_items SEMI JOIN orderless USING (project, order_item_id)
GROUP BY ALL
UNION ALL
SELECT 'order_without_items', o.project, entity_id, count(*)
FROM shop_orders o ANTI JOIN latest_items i ON i.project = o.project AND i.order_id = o.entity_id
GROUP BY ALL
UNION ALL
SELECT if(type = 0, 'shipment_without_item', 'return_without_item'), project, order_item_id, count(*)
FROM stored_lines ANTI JOIN order_items USING (project, order_item_id)
GROUP BY ALL
