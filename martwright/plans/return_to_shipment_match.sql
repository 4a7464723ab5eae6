-- uses: distinct_lines
SELECT r.project, r.order_item_id, r.line_id AS return_id, r.created_at AS returned_at, r.qty,
       s.line_id AS shipment_item_id, s.created_at AS shipped_at,
       (r.local_date - s.local_date)::INT AS days_kept
FROM (FROM distinct_lines WHERE type = 1) r
LEFT JOIN (FROM distinct_lines WHERE type = 0) s
    ON s.project = r.project AND s.order_item_id = r.order_item_id AND s.created_at <= r.created_at
QUALIFY row_number() OVER (
    PARTITION BY r.project, r.order_item_id, r.line_id
    ORDER BY s.created_at DESC, s.line_id DESC) = 1
