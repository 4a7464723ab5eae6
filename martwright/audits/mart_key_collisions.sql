-- uses: stored_lines
SELECT project, order_item_id, line_id,
       count(*) FILTER (type = 0) AS shipment_rows, count(*) FILTER (type = 1) AS return_rows,
       CASE WHEN count(DISTINCT type) = 2 THEN 'shipment_and_return'
            WHEN count(DISTINCT row_id) > 1 THEN 'resent'
            ELSE 'repeat' END AS kind,
       first(qty ORDER BY type DESC, row_id DESC)::BIGINT AS kept_qty,
       (sum(qty) - kept_qty)::BIGINT AS dropped_qty
FROM stored_lines
GROUP BY project, order_item_id, line_id
HAVING count(*) > 1
