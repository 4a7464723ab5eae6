-- uses: latest_commissions, current_orders, classify_channel, order_source_detail
WITH affiliate_orders AS (
    SELECT o.project, o.entity_id, o.status, o.created_at AS placed_at, o.row_id AS load,
           g.store_group_nm, d.source AS credited_to
    FROM current_orders o
    JOIN store_groups g ON g.store_name = trim(o.store_name, ' ')
    JOIN classify_channel c ON c.source_medium = o.utm_source || ' / ' || o.utm_medium
    LEFT JOIN order_source_detail d ON d.project = o.project AND d.entity_id = o.entity_id
    WHERE c.source = 'Advcake'
), traced AS (
    SELECT *, count(entity_id) OVER (PARTITION BY commission_id) AS candidates
    FROM latest_commissions
    LEFT JOIN affiliate_orders ON store_group_nm = store_name
        AND placed_at BETWEEN created_at - INTERVAL 10 MINUTE AND created_at
    QUALIFY row_number() OVER (PARTITION BY commission_id ORDER BY placed_at DESC, load DESC) = 1
)
SELECT commission_id, store_name, created_at, final_commission, candidates, project, entity_id, status,
       CASE WHEN coalesce(final_commission, 0) <= 0 THEN 'nothing_due'
            WHEN candidates = 0 THEN 'no_order'
            WHEN candidates > 1 THEN 'ambiguous'
            WHEN status IN ('canceled', 'closed') THEN 'lost_order'
            WHEN credited_to = 'Get4Click' THEN 'coupon_fee_too'
            ELSE 'ok' END AS finding
FROM traced
