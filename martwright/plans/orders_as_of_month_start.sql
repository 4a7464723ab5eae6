WITH snapshots AS (
    SELECT unnest(generate_series(DATE '2019-11-01', DATE '2022-03-01', INTERVAL 1 MONTH)) AS taken
), in_force AS (
    SELECT *, subtotal + shipping_amount - discount_amount - giftcard_amount AS net_total
    FROM snapshots JOIN shop_orders ON version_at < taken
    QUALIFY row_number() OVER (
        PARTITION BY taken, project, entity_id ORDER BY version_at DESC, row_id DESC) = 1
)
SELECT taken::DATE AS snapshot_date, project, status, count(*) AS orders,
       sum(CASE WHEN net_total > 0 THEN net_total ELSE 0 END)::DECIMAL(18, 2) AS revenue
FROM in_force
GROUP BY ALL
