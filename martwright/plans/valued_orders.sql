-- uses: current_orders
-- Current orders with the derived fields that reports share.
SELECT o.*,
       trim(o.store_name, ' ') AS storefront,
       g.store_group_nm AS store_group,
       created_at::DATE AS date,
       utm_source || ' / ' || utm_medium AS source_medium,
       status IN ('canceled', 'closed') AS is_lost,
       subtotal + shipping_amount - discount_amount - giftcard_amount AS net_total,
       CASE WHEN net_total > 0 THEN net_total ELSE 0 END AS revenue,
       regexp_matches(coalesce(lower(coupon_code), ''), 'g[f4][cс]|get4') AS has_partner_coupon,
       coalesce(g.store_group_nm <> 'Other' AND project <> 'luxe', false) AS is_marketed
FROM current_orders o
LEFT JOIN store_groups g ON g.store_name = trim(o.store_name, ' ')
