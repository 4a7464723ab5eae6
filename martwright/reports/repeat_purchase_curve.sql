-- uses: customer_orders, classify_channel
WITH past AS (
    FROM customer_orders WHERE date < DATE '2022-03-22'
), watched AS (
    SELECT c.source AS channel, again.date IS NOT NULL AS came_back,
           ((coalesce(again.date, DATE '2022-03-22') - opening.date) // 7)::INT AS week
    FROM (FROM past WHERE order_number = 1) opening
    LEFT JOIN (FROM past WHERE order_number = 2) again USING (customer_id)
    JOIN classify_channel c ON c.source_medium IS NOT DISTINCT FROM opening.source_medium
), weeks AS (
    SELECT channel, week,
           (sum(count(*)) OVER (PARTITION BY channel ORDER BY week DESC))::BIGINT AS waiting,
           count(*) FILTER (came_back) AS second_orders
    FROM watched
    GROUP BY channel, week
)
SELECT *, 1 - product(1 - second_orders / waiting) OVER (PARTITION BY channel ORDER BY week) AS repeat_rate
FROM weeks
