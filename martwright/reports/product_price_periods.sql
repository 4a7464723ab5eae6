-- uses: items_in_force
WITH days AS (
    SELECT project, product_id, (created_at + INTERVAL 3 HOUR)::DATE AS day,
           last(price ORDER BY created_at, row_id) AS price, sum(qty_ordered) AS units
    FROM items_in_force
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY project, product_id ORDER BY day)
              - row_number() OVER (PARTITION BY project, product_id, price ORDER BY day) AS run
    FROM days
)
SELECT project, product_id, min(day) AS first_day, max(day) AS last_day, price,
       lag(price) OVER (PARTITION BY project, product_id ORDER BY min(day)) AS previous_price,
       sum(units)::BIGINT AS units
FROM runs
GROUP BY project, product_id, price, run
