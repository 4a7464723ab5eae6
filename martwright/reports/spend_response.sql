-- uses: platform_costs, latest_sessions
WITH spent AS (
    SELECT store_name, date, coalesce(sum(cost), 0) AS spend FROM platform_costs GROUP BY ALL
), visited AS (
    SELECT store_name, date, sum(sessions) AS visits FROM latest_sessions GROUP BY ALL
)
SELECT store_name, count(*) AS days, regr_slope(visits, spend) AS slope,
       regr_intercept(visits, spend) AS intercept,
       if(count(DISTINCT visits) > 1, corr(visits, spend) ** 2, NULL) AS r_squared
FROM spent JOIN visited USING (store_name, date)
WHERE date < DATE '2022-03-22'
GROUP BY store_name
HAVING count(*) >= 3 AND count(DISTINCT spend) > 1
