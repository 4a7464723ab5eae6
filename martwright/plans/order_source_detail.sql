-- uses: valued_orders
SELECT project, entity_id, status, store_group AS store_name, last_increment_id,
       date AS created_at, shipment_created_at::DATE AS shipment_created_at,
       rma_created_at::DATE AS rma_created_at, net_total::DECIMAL(18, 2) AS grand_total,
       source_medium,
       coalesce(
           if(has_partner_coupon, 'Get4Click', NULL),
           (SELECT arg_min(label, rule_id) FROM source_rules
            WHERE rule_set = 'order' AND source_medium LIKE pattern),
           'Остальное') AS source
FROM valued_orders
WHERE is_marketed
