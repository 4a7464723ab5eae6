-- uses: latest_sessions
SELECT store_name, source_medium, today.date, today.sessions, count(*) AS history_days,
       avg(past.sessions) AS mean_sessions, stddev_pop(past.sessions) AS stddev_sessions,
       (today.sessions - mean_sessions) / stddev_sessions AS z_score
FROM latest_sessions today JOIN latest_sessions past USING (store_name, source_medium)
WHERE today.date - past.date BETWEEN 1 AND 28
GROUP BY store_name, source_medium, today.date, today.sessions
HAVING count(*) >= 7
   AND min(past.sessions) < max(past.sessions)
   AND sum(today.sessions - past.sessions) * sum(today.sessions - past.sessions)
       > 9 * (count(*) * sum(past.sessions::HUGEINT * past.sessions)
              - sum(past.sessions) * sum(past.sessions))
