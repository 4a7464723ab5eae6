-- uses: latest_sessions, classify_channel
SELECT r.rule_id, pattern, label,
       count(DISTINCT source_medium) AS values_matched,
       count(DISTINCT source_medium) FILTER (s.rule_id = r.rule_id) AS values_won,
       coalesce(sum(sessions), 0)::BIGINT AS sessions_matched,
       coalesce(sum(sessions) FILTER (s.rule_id = r.rule_id), 0)::BIGINT AS sessions_won,
       CASE WHEN values_matched = 0 THEN 'unused'
            WHEN values_won = 0 THEN 'shadowed'
            ELSE 'active' END AS state
FROM (FROM source_rules WHERE rule_set = 'channel') r
LEFT JOIN (FROM latest_sessions JOIN classify_channel USING (source_medium)) s
    ON source_medium LIKE pattern
GROUP BY r.rule_id, pattern, label
