-- uses: order_item_mart
WITH sold AS (
    SELECT store_name, product_id, years_back,
           year(shipment_created_at) + years_back AS year, quarter(shipment_created_at) AS quarter,
           sum(shipped_qty) AS units, (sum(grand_total) * 100)::HUGEINT AS revenue_cents,
           (sum(margin_rub) * 100)::HUGEINT AS margin_cents
    FROM order_item_mart, (VALUES (0), (1)) AS spans(years_back)
    WHERE shipment_type <> 'w/o shipment'
      AND shipment_created_at + to_years(years_back) < DATE '2022-03-22'
    GROUP BY ALL
), compared AS (
    SELECT store_name, year || 'Q' || quarter AS yearquarter, old.units AS units_then,
           coalesce(old.margin_cents, 0) AS margin_then, coalesce(new.margin_cents, 0) AS margin_now,
           coalesce(old.units > 0 AND new.units > 0, false) AS continues,
           if(continues, old.margin_cents * new.units // old.units - margin_then, 0) AS volume,
           if(continues, new.revenue_cents - old.revenue_cents * new.units // old.units, 0) AS price,
           if(continues, 0, margin_now - margin_then) AS assortment
    FROM (FROM sold WHERE years_back = 0) new
    FULL JOIN (FROM sold WHERE years_back = 1) old USING (store_name, product_id, year, quarter)
), bridged AS (
    SELECT store_name, yearquarter, if(count(units_then) > 0, 0.01, NULL) AS cent,
           sum(margin_then)::BIGINT AS base, sum(volume)::BIGINT AS by_volume,
           sum(price)::BIGINT AS by_price, sum(assortment)::BIGINT AS by_assortment,
           sum(margin_now)::BIGINT AS reached
    FROM compared
    GROUP BY store_name, yearquarter
)
SELECT store_name, yearquarter, (base * cent)::DECIMAL(18, 2) AS margin_year_ago,
       (by_volume * cent)::DECIMAL(18, 2) AS volume_effect,
       (by_price * cent)::DECIMAL(18, 2) AS price_effect,
       ((reached - base - by_volume - by_price - by_assortment) * cent)::DECIMAL(18, 2)
           AS cost_effect,
       (by_assortment * cent)::DECIMAL(18, 2) AS assortment_effect,
       (reached * 0.01)::DECIMAL(18, 2) AS margin
FROM bridged
