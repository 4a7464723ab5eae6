-- uses: order_source_detail, classify_channel
SELECT o.source AS order_source, c.source AS channel, count(*) AS orders,
       coalesce(sum(grand_total), 0)::DECIMAL(18, 2) AS grand_total,
       count(*) / sum(count(*)) OVER (PARTITION BY c.source) AS channel_share
FROM order_source_detail o
JOIN classify_channel c ON c.source_medium IS NOT DISTINCT FROM o.source_medium
WHERE status NOT IN ('canceled', 'closed')
GROUP BY o.source, c.source
