-- uses: all_channel_costs, latest_sessions, classify_channel
WITH spent AS (
    SELECT store_name, date, lower(source) AS channel,
           (coalesce(sum(cost), 0) * 10000)::HUGEINT AS fine_units
    FROM all_channel_costs
    GROUP BY ALL
), visits AS (
    SELECT store_name, date, lower(source) AS channel, source_medium, sessions,
           sum(sessions) OVER (channel_day ORDER BY source_medium) AS so_far,
           sum(sessions) OVER channel_day AS whole
    FROM latest_sessions JOIN classify_channel USING (source_medium)
    WHERE sessions > 0
    WINDOW channel_day AS (PARTITION BY store_name, date, lower(source))
)
SELECT store_name AS store_group, date, channel, source_medium, coalesce(sessions, 0) AS sessions,
       (coalesce(fine_units * so_far // whole - fine_units * (so_far - visits.sessions) // whole,
                 fine_units)::BIGINT * 0.0001)::DECIMAL(18, 4) AS cost
FROM spent LEFT JOIN visits USING (store_name, date, channel)
