WITH moments AS (
    SELECT project, entity_id, version_at, arg_max(status, row_id) AS status
    FROM shop_orders
    GROUP BY project, entity_id, version_at
), changes AS (
    SELECT *, lag(status) OVER (PARTITION BY project, entity_id ORDER BY version_at) AS previous_status
    FROM moments
    QUALIFY status IS DISTINCT FROM previous_status
)
SELECT project, entity_id, (row_number() OVER in_time)::INT AS step, status, previous_status,
       version_at AS valid_from, lead(version_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY project, entity_id ORDER BY version_at)
