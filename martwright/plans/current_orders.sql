-- The current version of every order, and how many versions it has.
SELECT *, count(DISTINCT row_id) OVER (PARTITION BY project, entity_id) AS versions
FROM shop_orders
QUALIFY row_number() OVER (
    PARTITION BY project, entity_id ORDER BY version_at DESC, row_id DESC) = 1
