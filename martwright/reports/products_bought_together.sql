-- uses: items_in_force
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM (SELECT DISTINCT project, order_id, product_id FROM items_in_force WHERE is_gift <> '1')
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.popularity AS baskets_a, b.popularity AS baskets_b,
       count(*) * (SELECT count(DISTINCT (project, order_id)) FROM members)
           / (a.popularity * b.popularity) AS lift
FROM members a JOIN members b USING (project, order_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.popularity, b.popularity
HAVING count(*) >= 3
