-- uses: distinct_lines
SELECT project, order_item_id, type, line_id, qty, created_at, local_date, signed_qty,
       (sum(signed_qty) OVER (
           PARTITION BY project, order_item_id ORDER BY created_at, type, line_id))::BIGINT AS balance
FROM distinct_lines
