-- uses: order_session_stack, classify_channel
-- Daily order and session rows with their channel.
SELECT t.*, c.utm_source, c.utm_medium, c.source, lower(c.source) AS channel
FROM order_session_stack t
JOIN classify_channel c ON c.source_medium IS NOT DISTINCT FROM t.source_medium
