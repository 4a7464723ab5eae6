-- uses: order_item_mart
WITH lines AS (
    SELECT attribute_set, order_created_at AS day, DATE '2022-03-22' - day AS age,
           greatest(shipment_created_at - day, 0) AS delay,
           if(shipment_type = 'shipment', grand_total, 0) AS earned,
           if(shipment_type = 'rma', -grand_total, 0) AS given_back
    FROM order_item_mart
    WHERE shipment_created_at < DATE '2022-03-22' AND age > 0
), days AS (
    SELECT attribute_set, day, age, sum(earned) AS shipped, sum(given_back) AS refunded
    FROM lines
    GROUP BY ALL
), delays AS (
    SELECT attribute_set, delay, sum(given_back) AS refunded_then FROM lines GROUP BY ALL
), rates AS (
    SELECT l.attribute_set, delay, refunded_then / nullif(sum(shipped), 0) AS rate
    FROM delays l JOIN days d ON d.attribute_set IS NOT DISTINCT FROM l.attribute_set AND age > delay
    GROUP BY l.attribute_set, delay, refunded_then
)
SELECT attribute_set, strftime(day, '%Y%m') AS yearmonth,
       sum(shipped)::DECIMAL(18, 2) AS shipped_revenue, sum(refunded)::DECIMAL(18, 2) AS refunds,
       sum(shipped * (
           SELECT coalesce(sum(rate), 0) FROM rates r
           WHERE r.attribute_set IS NOT DISTINCT FROM d.attribute_set AND delay >= age
       )) AS expected_refunds
FROM days d
GROUP BY attribute_set, yearmonth
