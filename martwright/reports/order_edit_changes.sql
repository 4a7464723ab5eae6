-- uses: current_orders, latest_items
WITH replaced AS (
    SELECT old.project, old.entity_id, old.last_order_id
    FROM current_orders old
    JOIN current_orders new ON new.project = old.project AND new.entity_id = old.last_order_id
    WHERE old.entity_id <> old.last_order_id
), contents AS (
    SELECT replaced.*, order_id, product_id,
           sum(qty_ordered) AS units, sum(row_total_with_discount) AS worth
    FROM replaced JOIN latest_items USING (project)
    WHERE order_id IN (entity_id, last_order_id)
    GROUP BY ALL
)
SELECT project, entity_id, product_id, last_order_id,
       CASE WHEN old.order_id IS NULL THEN 'added'
            WHEN new.order_id IS NULL THEN 'removed'
            WHEN old.units <> new.units THEN 'quantity'
            WHEN old.worth <> new.worth THEN 'value' END AS change,
       coalesce(old.units, 0)::BIGINT AS units_before, coalesce(new.units, 0)::BIGINT AS units_after,
       coalesce(old.worth, 0)::DECIMAL(18, 2) AS value_before,
       coalesce(new.worth, 0)::DECIMAL(18, 2) AS value_after
FROM (FROM contents WHERE order_id = entity_id) old
FULL JOIN (FROM contents WHERE order_id = last_order_id) new
    USING (project, entity_id, last_order_id, product_id)
WHERE change IS NOT NULL
