-- uses: order_item_mart
SELECT project, order_yearmonth, shipment_yearmonth, delivery_yearmonth, shipment_type,
       count(*) AS mart_rows, sum(qty)::BIGINT AS units, sum(grand_total)::DECIMAL(18, 2) AS revenue,
       units / nullif(sum(units) OVER (PARTITION BY project, order_yearmonth, shipment_type), 0) AS unit_share
FROM order_item_mart
GROUP BY project, order_yearmonth, shipment_yearmonth, delivery_yearmonth, shipment_type
