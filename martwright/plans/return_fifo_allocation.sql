-- uses: distinct_lines
WITH spans AS (
    SELECT *, sum(qty) OVER (
        PARTITION BY project, order_item_id, type ORDER BY created_at, line_id)::BIGINT AS so_far
    FROM distinct_lines
    WHERE qty > 0
), single_units AS (
    SELECT *, unnest(range(so_far - qty, so_far)) AS unit
    FROM spans SEMI JOIN return_items USING (project, order_item_id)
)
SELECT project, order_item_id, r.line_id AS return_id, s.line_id AS shipment_item_id,
       count(*) AS units, (r.local_date - s.local_date)::INT AS days_kept
FROM (FROM single_units WHERE type = 1) r
LEFT JOIN (FROM single_units WHERE type = 0) s USING (project, order_item_id, unit)
GROUP BY ALL
