-- Every stored shipment to a customer (type 0) and return (type 1).
SELECT * RENAME (shipment_item_id AS line_id) FROM shipment_items WHERE type = 0
UNION ALL BY NAME
SELECT * RENAME (id AS line_id), 1 AS type FROM return_items
