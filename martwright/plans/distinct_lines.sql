-- uses: stored_lines
-- Each line as it was last sent.
SELECT *, (created_at + INTERVAL 3 HOUR)::DATE AS local_date, qty * (1 - 2 * type) AS signed_qty
FROM stored_lines
QUALIFY row_number() OVER (
    PARTITION BY project, order_item_id, type, line_id ORDER BY row_id DESC) = 1
