-- uses: order_item_mart
SELECT store_name, shipment_yearquarter,
       (row_number() OVER (
           PARTITION BY store_name, shipment_yearquarter
           ORDER BY sum(margin_rub) DESC, product_id))::INT AS rank,
       product_id, sum(shipped_qty)::BIGINT AS units, sum(grand_total)::DECIMAL(18, 2) AS revenue,
       sum(margin_rub)::DECIMAL(18, 2) AS margin
FROM order_item_mart
WHERE shipment_type <> 'w/o shipment'
GROUP BY store_name, shipment_yearquarter, product_id
QUALIFY rank <= 10
