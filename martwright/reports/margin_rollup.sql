-- uses: order_item_mart
SELECT (3 - bit_count(grouping(project, store_name, order_yearmonth)))::INT AS level,
       project, store_name, order_yearmonth,
       count(DISTINCT (project, order_id)) AS orders, sum(shipped_qty)::BIGINT AS units,
       sum(grand_total)::DECIMAL(18, 2) AS revenue, sum(total_cost)::DECIMAL(18, 2) AS total_cost,
       sum(margin_rub)::DECIMAL(18, 2) AS margin, margin / nullif(revenue, 0) AS margin_share
FROM order_item_mart
WHERE shipment_type <> 'w/o shipment'
GROUP BY ROLLUP (project, store_name, order_yearmonth)
HAVING count(*) > 0
