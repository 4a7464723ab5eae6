-- uses: traffic_cost_mart
FROM traffic_cost_mart
