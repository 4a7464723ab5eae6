SELECT source, store_name, date, clicks, cost::DECIMAL(18, 4) AS cost
FROM ad_costs
QUALIFY row_number() OVER (
    PARTITION BY source, store_name, date ORDER BY version_at DESC, row_id DESC) = 1
