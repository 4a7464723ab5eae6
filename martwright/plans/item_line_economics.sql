-- uses: priced_lines
SELECT project, order_item_id, line_id, shipment_type, qty, shipped_qty,
       row_total, grand_total, total_cost, margin_rub
FROM priced_lines
