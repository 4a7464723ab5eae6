-- uses: current_orders, items_in_force
SELECT o.project, entity_id, count(*) AS item_count,
       sum(row_total)::DECIMAL(18, 2) AS items_subtotal,
       sum(row_total - row_total_with_discount)::DECIMAL(18, 2) AS items_discount,
       (coalesce(subtotal, 0) - items_subtotal)::DECIMAL(18, 2) AS subtotal_gap,
       (coalesce(discount_amount, 0) - items_discount)::DECIMAL(18, 2) AS discount_gap
FROM current_orders o JOIN items_in_force i ON i.project = o.project AND i.order_id = o.entity_id
GROUP BY o.project, entity_id, subtotal, discount_amount
HAVING subtotal_gap <> 0 OR discount_gap <> 0
