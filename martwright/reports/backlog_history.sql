-- uses: items_in_force, valued_orders, distinct_lines
WITH items AS MATERIALIZED (
    SELECT storefront, i.project, order_item_id, qty_ordered,
           (i.created_at + INTERVAL 3 HOUR)::DATE AS ordered_on
    FROM items_in_force i JOIN valued_orders o ON o.project = i.project AND o.entity_id = i.order_id
    WHERE NOT is_lost
), shipments AS (
    SELECT *, sum(qty) OVER (PARTITION BY project, order_item_id ORDER BY created_at, line_id) AS so_far
    FROM distinct_lines
    WHERE type = 0
), events(store_name, date, came, went) AS (
    SELECT storefront, ordered_on, greatest(qty_ordered, 0), 0 FROM items
    UNION ALL
    SELECT storefront, greatest(local_date, ordered_on), 0,
           least(so_far, qty_ordered) - least(so_far - qty, qty_ordered)
    FROM items JOIN shipments USING (project, order_item_id)
)
SELECT store_name, date, sum(came)::BIGINT AS ordered, sum(went)::BIGINT AS shipped,
       (sum(ordered - shipped) OVER (PARTITION BY store_name ORDER BY date))::BIGINT AS open_units
FROM events
WHERE came <> 0 OR went <> 0
GROUP BY store_name, date
