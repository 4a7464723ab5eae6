-- uses: order_item_mart
SELECT manufacturer, attribute_set, order_yearquarter,
       sum(if(shipment_type = 'shipment', qty, 0))::BIGINT AS shipped_units,
       sum(if(shipment_type = 'rma', qty, 0))::BIGINT AS returned_units,
       sum(if(shipment_type = 'shipment', grand_total, 0))::DECIMAL(18, 2) AS shipped_revenue,
       sum(if(shipment_type = 'rma', -grand_total, 0))::DECIMAL(18, 2) AS refunds,
       returned_units / nullif(shipped_units, 0) AS return_rate
FROM order_item_mart
WHERE shipment_type <> 'w/o shipment' AND is_gift <> '1'
GROUP BY manufacturer, attribute_set, order_yearquarter
