WITH seen AS (
    SELECT source_medium FROM web_sessions
    UNION
    SELECT utm_source || ' / ' || utm_medium FROM shop_orders
)
SELECT source_medium,
       string_split(source_medium, ' / ')[1] AS utm_source,
       if(source_medium IS NULL, NULL, coalesce(string_split(source_medium, ' / ')[2], '')) AS utm_medium,
       min(rule_id) AS rule_id,
       coalesce(arg_min(label, rule_id), 'Остальное') AS source
FROM seen
LEFT JOIN (FROM source_rules WHERE rule_set = 'channel') ON source_medium LIKE pattern
GROUP BY source_medium
