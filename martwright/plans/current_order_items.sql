-- uses: items_in_force
SELECT project, order_item_id, order_id, product_id, sku, name, manufacturer, attribute_set,
       created_at, qty_ordered, qty_shipped, qty_returned, price, cost, row_total,
       row_total_with_discount, returned_amount, version_at, row_id
FROM items_in_force
