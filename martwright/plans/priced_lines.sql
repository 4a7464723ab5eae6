-- uses: items_in_force, stored_lines
-- Each item's amounts shared out over its stored lines, worked in whole cents.
WITH cases AS (
    SELECT i.*, 'shipment' AS shipment_type,
           l.line_id, l.row_id AS line_row_id, l.created_at AS line_created_at,
           l.qty, l.qty AS shipped_qty, i.cost AS signed_cost,
           i.row_total * l.qty::HUGEINT AS gross, i.qty_shipped AS gross_divisor,
           i.row_total_with_discount * l.qty::HUGEINT AS net, i.qty_shipped AS net_divisor
    FROM items_in_force i JOIN stored_lines l USING (project, order_item_id)
    WHERE l.type = 0
    UNION ALL
    SELECT i.*, 'rma', l.line_id, l.row_id, l.created_at,
           l.qty, -l.qty, -i.cost,
           -i.returned_amount * l.qty::HUGEINT, i.qty_returned,
           -i.returned_amount * l.qty::HUGEINT, i.qty_shipped
    FROM items_in_force i JOIN stored_lines l USING (project, order_item_id)
    WHERE l.type = 1
    UNION ALL
    SELECT *, 'w/o shipment', NULL, NULL, NULL,
           qty_ordered, 0, cost,
           row_total, 1,
           row_total_with_discount, (qty_shipped <> 0)::INT
    FROM items_in_force ANTI JOIN stored_lines USING (project, order_item_id)
), cents AS (
    SELECT *,
           if(gross_divisor = 0, 0, (gross * 100)::HUGEINT // greatest(gross_divisor, 1)) AS gross_cents,
           if(net_divisor = 0, 0, (net * 100)::HUGEINT // greatest(net_divisor, 1)) AS net_cents
    FROM cases
)
SELECT * REPLACE (signed_cost AS cost, (gross_cents::BIGINT * 0.01)::DECIMAL(18, 2) AS row_total),
       (net_cents::BIGINT * 0.01)::DECIMAL(18, 2) AS grand_total,
       (signed_cost * qty::BIGINT)::DECIMAL(18, 2) AS total_cost,
       if(gross_divisor = 0, 0, grand_total - total_cost)::DECIMAL(18, 2) AS margin_rub
FROM cents
