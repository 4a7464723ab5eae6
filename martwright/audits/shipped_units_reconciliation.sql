-- uses: items_in_force, distinct_lines
WITH counted AS (
    SELECT project, order_item_id, qty_ordered, qty_shipped, qty_returned,
           sum(if(type = 0, qty, 0))::BIGINT AS line_shipped,
           sum(if(type = 1, qty, 0))::BIGINT AS line_returned
    FROM items_in_force LEFT JOIN distinct_lines USING (project, order_item_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN line_shipped <> qty_shipped THEN 'shipped_differs'
            WHEN line_returned <> qty_returned THEN 'returned_differs'
            WHEN line_shipped > qty_ordered THEN 'over_shipped'
            WHEN line_returned > line_shipped THEN 'over_returned' END AS problem
FROM counted
WHERE problem IS NOT NULL
