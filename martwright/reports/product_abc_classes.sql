-- uses: items_in_force
WITH ranked AS (
    SELECT product_id, sum(row_total_with_discount - returned_amount)::DECIMAL(18, 2) AS revenue,
           row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
           sum(revenue) OVER () AS whole
    FROM items_in_force
    WHERE qty_shipped > 0
    GROUP BY product_id
    HAVING revenue > 0
)
SELECT product_id, revenue, rank, so_far / whole AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * whole THEN 'A'
            WHEN so_far - revenue < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
