-- uses: monthly_commission
SELECT store_name, date, 0::BIGINT AS clicks,
       (((commission * 10000::BIGINT)::BIGINT // if(date >= DATE '2022-03-01', 21, days_in_month))
           * 0.0001)::DECIMAL(18, 4) AS cost
FROM monthly_commission JOIN calendar_days USING (yearmonth)
WHERE date < DATE '2022-03-22'
