-- uses: valued_orders
WITH recent AS (
    SELECT storefront, source_medium, payment_method, shipping_method, region, customer_group,
           date >= DATE '2022-03-22' - 28 AS is_late, (revenue * 100)::HUGEINT AS cents
    FROM valued_orders
    WHERE NOT is_lost AND DATE '2022-03-22' - date BETWEEN 1 AND 56
), segments AS (
    SELECT storefront, dimension, value,
           sum(if(is_late, 0, cents)) AS early, sum(if(is_late, cents, 0)) AS late,
           late - coalesce(early * sum(late) OVER store // nullif(sum(early) OVER store, 0), 0) AS beyond
    FROM recent UNPIVOT INCLUDE NULLS (
        value FOR dimension IN (source_medium, payment_method, shipping_method, region, customer_group))
    GROUP BY storefront, dimension, value
    WINDOW store AS (PARTITION BY storefront, dimension)
)
SELECT storefront AS store_name, dimension, value,
       (early::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue_before,
       (late::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue,
       (beyond::BIGINT * 0.01)::DECIMAL(18, 2) AS surprise,
       (row_number() OVER (
           PARTITION BY storefront ORDER BY abs(beyond) DESC, dimension, value NULLS FIRST))::INT AS rank
FROM segments
WHERE beyond <> 0
QUALIFY rank <= 5
