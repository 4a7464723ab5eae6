-- The mart as of the previous run: the same statement over the source rows made before then.
WITH shop_orders AS (FROM main.shop_orders WHERE version_at < DATE '2022-02-22'),
     order_items AS (FROM main.order_items WHERE version_at < DATE '2022-02-22'),
     shipment_items AS (FROM main.shipment_items WHERE created_at < DATE '2022-02-22'),
     return_items AS (FROM main.return_items WHERE created_at < DATE '2022-02-22')
SELECT * REPLACE (DATE '2022-02-22' AS updated_at) FROM (${order_item_mart})
