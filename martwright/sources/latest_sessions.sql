-- The current figures of the sessions feed.
SELECT *
FROM web_sessions
QUALIFY row_number() OVER (
    PARTITION BY store_name, date, source_medium ORDER BY version_at DESC, row_id DESC) = 1
