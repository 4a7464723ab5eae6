-- uses: priced_lines, current_orders
WITH keyed AS (
    SELECT *, (created_at + INTERVAL 3 HOUR)::DATE AS order_day,
           (line_created_at + INTERVAL 3 HOUR)::DATE AS line_day
    FROM priced_lines
    QUALIFY row_number() OVER (
        PARTITION BY project, order_item_id, line_id
        ORDER BY shipment_type = 'rma' DESC, line_row_id DESC) = 1
)
SELECT i.project, order_item_id, coalesce(nullif(line_id, 0)::VARCHAR, '') AS shipment_item_id,
       attribute_set, business_group, is_gift, item_rule_ids, manufacturer, name, order_id,
       parent_group_product_sku, price, product_id, qty_returned, qty_shipped, retail_price,
       related_order_increment_id, sku, special_price,
       shipment_type, qty, shipped_qty, cost, row_total, grand_total AS row_total_with_discount,
       order_day AS order_created_at, line_day AS shipment_created_at,
       coalesce(COLUMNS(ordered.* EXCLUDE (date, days_in_month)), '') AS "order_\0",
       COLUMNS(shipped.* EXCLUDE (date, days_in_month)) AS "shipment_\0",
       city, complete_date, country_id, coupon_code, customer_group, customer_id, ext_type,
       last_order_id, partner_id, payment_method, region, rule_ids, shipping_description,
       shipping_method, shipping_type, staff_id, status, store_id, tags_customer, tags_order,
       utm_campaign, utm_content, utm_medium, utm_source, utm_term,
       grand_total, total_cost, margin_rub, total_cost AS real_cost, total_cost AS fifo_cost,
       payment_method AS invoice_method, trim(o.store_name, ' ') AS store_name, delivery_date,
       COLUMNS(due.* EXCLUDE (date, days_in_month)) AS "delivery_\0",
       DATE '2022-03-22' AS updated_at
FROM keyed i
JOIN current_orders o ON o.project = i.project AND o.entity_id = i.order_id
LEFT JOIN calendar_days ordered ON ordered.date = order_day
LEFT JOIN calendar_days shipped ON shipped.date = line_day
LEFT JOIN calendar_days due ON due.date = o.delivery_date
