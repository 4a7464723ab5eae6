-- uses: order_item_mart, previous_order_item_mart
WITH new_rows AS (
    SELECT project, order_item_id, shipment_item_id, grand_total, margin_rub, to_json(m) AS cells
    FROM (SELECT * EXCLUDE (updated_at) FROM order_item_mart) m
), old_rows AS (
    SELECT project, order_item_id, shipment_item_id, grand_total, margin_rub, to_json(m) AS cells
    FROM (SELECT * EXCLUDE (updated_at) FROM previous_order_item_mart) m
)
SELECT project, order_item_id, shipment_item_id,
       CASE WHEN o.cells IS NULL THEN 'added'
            WHEN n.cells IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed',
          array_to_string(list_sort(
              [name FOR name IN json_keys(n.cells) IF (n.cells -> name) <> (o.cells -> name)]), ','),
          NULL) AS changed_columns,
       (coalesce(n.grand_total, 0) - coalesce(o.grand_total, 0))::DECIMAL(18, 2) AS grand_total_delta,
       (coalesce(n.margin_rub, 0) - coalesce(o.margin_rub, 0))::DECIMAL(18, 2) AS margin_delta
FROM new_rows n FULL JOIN old_rows o USING (project, order_item_id, shipment_item_id)
WHERE n.cells IS DISTINCT FROM o.cells
