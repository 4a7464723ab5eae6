-- uses: order_item_mart
SELECT project, order_item_id, shipment_item_id, column_name, shipment_type, units::VARCHAR AS value
FROM order_item_mart UNPIVOT (units FOR column_name IN (qty, shipped_qty, qty_shipped, qty_returned))
WHERE units NOT BETWEEN 0 AND 65535
UNION ALL
SELECT project, order_item_id, shipment_item_id, 'order_created_at', shipment_type,
       order_created_at::VARCHAR
FROM order_item_mart
WHERE order_created_at NOT IN (SELECT date FROM calendar_days)
