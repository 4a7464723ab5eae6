-- uses: items_in_force, valued_orders, distinct_lines
WITH items AS (
    SELECT storefront, i.project, order_id, price,
           DATE '2022-03-22' - (i.created_at + INTERVAL 3 HOUR)::DATE AS age,
           qty_ordered - (
               SELECT coalesce(sum(qty), 0) FROM distinct_lines l
               WHERE type = 0 AND l.project = i.project AND l.order_item_id = i.order_item_id
           )::BIGINT AS waiting
    FROM items_in_force i JOIN valued_orders o ON o.project = i.project AND o.entity_id = i.order_id
    WHERE NOT is_lost
)
SELECT storefront AS store_name,
       CASE WHEN age > 30 THEN '31+' WHEN age > 7 THEN '8-30' WHEN age > 2 THEN '3-7' ELSE '0-2' END AS age_band,
       count(DISTINCT (project, order_id)) AS orders, count(*) AS open_items,
       sum(waiting)::BIGINT AS open_units, sum(price * waiting)::DECIMAL(18, 2) AS open_value
FROM items
WHERE waiting > 0
GROUP BY ALL
