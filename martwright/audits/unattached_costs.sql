-- uses: all_channel_costs, latest_sessions, classify_channel
SELECT c.source, c.store_name, c.date, count(*) AS cost_rows, sum(clicks)::BIGINT AS clicks,
       coalesce(sum(cost), 0)::DECIMAL(18, 4) AS cost
FROM all_channel_costs c
ANTI JOIN (FROM latest_sessions JOIN classify_channel USING (source_medium)) s
    ON s.store_name = c.store_name AND s.date = c.date AND lower(s.source) = lower(c.source)
GROUP BY c.source, c.store_name, c.date
