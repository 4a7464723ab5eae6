-- uses: daily_orders
FROM daily_orders
