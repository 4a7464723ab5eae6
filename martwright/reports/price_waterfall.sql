-- uses: order_item_mart, latest_items
WITH items AS (
    SELECT project, order_item_id, store_name, status, strftime(order_created_at, '%Y%m') AS yearmonth,
           sum(if(shipment_type = 'shipment', grand_total, 0)) AS shipped,
           sum(if(shipment_type = 'rma', grand_total, 0)) AS returned
    FROM order_item_mart
    GROUP BY ALL
)
SELECT project, store_name, yearmonth, sum(retail_price * qty_ordered)::DECIMAL(18, 2) AS list_value,
       (list_value - sum(row_total))::DECIMAL(18, 2) AS markdown,
       sum(row_total - row_total_with_discount)::DECIMAL(18, 2) AS discount,
       sum(if(status = 'canceled', row_total_with_discount - shipped, 0))::DECIMAL(18, 2)
           AS canceled_value,
       sum(if(status <> 'canceled', row_total_with_discount - shipped, 0))::DECIMAL(18, 2)
           AS unshipped_value,
       (-sum(returned))::DECIMAL(18, 2) AS refunds, sum(shipped + returned)::DECIMAL(18, 2) AS revenue,
       revenue::DOUBLE / nullif(list_value, 0)::DOUBLE AS realized_share
FROM items JOIN latest_items USING (project, order_item_id)
GROUP BY project, store_name, yearmonth
