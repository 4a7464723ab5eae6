-- uses: current_orders
SELECT project, entity_id, status, store_name, customer_id, created_at, shipment_created_at,
       rma_created_at, subtotal, shipping_amount, discount_amount, giftcard_amount,
       version_at, row_id
FROM current_orders
