-- uses: stored_lines
WITH mentioned(date) AS (
    SELECT created_at::DATE FROM shop_orders
    UNION ALL SELECT delivery_date FROM shop_orders WHERE delivery_date IS NOT NULL
    UNION ALL SELECT (created_at + INTERVAL 3 HOUR)::DATE FROM order_items
    UNION ALL SELECT (created_at + INTERVAL 3 HOUR)::DATE FROM stored_lines
    UNION ALL SELECT date FROM web_sessions
    UNION ALL SELECT date FROM ad_costs
    UNION ALL SELECT unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE
    FROM (SELECT unnest(list_distinct([date_trunc('month', created_at),
                                       date_trunc('month', updated_at)])) AS month
          FROM affiliate_commissions)
)
SELECT date,
       date_trunc('week', date)::DATE || ' - ' || (date_trunc('week', date)::DATE + 6) AS week_from_to,
       strftime(date, '%G%V') AS yearweek, strftime(date, '%Y%m') AS yearmonth,
       year(date) || 'Q' || quarter(date) AS yearquarter,
       ['январь', 'февраль', 'март', 'апрель', 'май', 'июнь', 'июль', 'август', 'сентябрь',
        'октябрь', 'ноябрь', 'декабрь'][month(date)] || ' ' || year(date) AS month_year,
       year(date)::VARCHAR AS year, day(last_day(date))::INT AS days_in_month, count(*) AS mentions
FROM mentioned ANTI JOIN calendar_days USING (date)
GROUP BY date
