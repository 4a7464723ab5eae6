-- uses: order_item_mart_refresh
SELECT * EXCLUDE (updated_at) FROM order_item_mart_refresh
