-- The current version of every order item, of any edition.
SELECT *
FROM order_items
QUALIFY row_number() OVER (
    PARTITION BY project, order_item_id ORDER BY version_at DESC, row_id DESC) = 1
