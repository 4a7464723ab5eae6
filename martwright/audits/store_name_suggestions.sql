-- uses: valued_orders
WITH unlisted AS (
    SELECT storefront, count(*) AS orders, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM valued_orders
    WHERE NOT is_lost AND store_group IS NULL
    GROUP BY storefront
)
SELECT storefront AS store_name, orders, revenue, min(g.store_name) AS suggested_name,
       arg_min(store_group_nm, g.store_name) AS suggested_group
FROM unlisted
LEFT JOIN store_groups g
    ON regexp_replace(lower(g.store_name), '[\s\x{A0}]', '', 'g')
     = regexp_replace(lower(storefront), '[\s\x{A0}]', '', 'g')
GROUP BY storefront, orders, revenue
