-- uses: order_item_mart
SELECT project, order_item_id, shipment_item_id, attribute_set, is_gift, manufacturer, name,
       order_id, price, product_id, qty_returned, qty_shipped, retail_price, special_price,
       shipment_type, qty, shipped_qty, cost, row_total, row_total_with_discount,
       order_created_at, shipment_created_at, order_yearmonth, order_yearquarter,
       shipment_yearmonth, shipment_yearquarter, customer_id, last_order_id, status,
       grand_total, total_cost, margin_rub, real_cost, fifo_cost, invoice_method, store_name,
       delivery_date, delivery_yearmonth, delivery_yearquarter, updated_at
FROM order_item_mart
