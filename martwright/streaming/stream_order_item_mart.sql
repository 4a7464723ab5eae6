-- uses: order_item_mart_incremental
FROM order_item_mart_incremental
