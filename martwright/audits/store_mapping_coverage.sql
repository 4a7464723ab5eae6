-- uses: valued_orders
WITH chains AS (
    SELECT storefront, count(*) AS orders, store_group, view_name,
           coalesce(view_name, 'Остальное') AS store_name_filter
    FROM valued_orders LEFT JOIN store_view_map ON short_store_name = store_group
    GROUP BY ALL
)
SELECT storefront AS store_name, orders, store_group AS short_store_name, store_name_filter,
       count(name) AS view_rows, min(project) AS project,
       CASE WHEN store_group IS NULL THEN 'no_group'
            WHEN view_name IS NULL THEN 'no_view'
            WHEN view_rows = 0 THEN 'no_project'
            WHEN view_rows > 1 THEN 'repeated_view' END AS problem
FROM chains LEFT JOIN store_views ON name = store_name_filter
GROUP BY storefront, orders, store_group, view_name, store_name_filter
