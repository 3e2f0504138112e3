-- Rows per (log, UTC day of timestamp) of the three activity logs.
WITH logs AS (
    SELECT 'search_log' AS log, "timestamp" FROM search_log
    UNION ALL SELECT 'pv_log', "timestamp" FROM pv_log
    UNION ALL SELECT 'favorite_log', "timestamp" FROM favorite_log
)
SELECT log, CAST(timezone('UTC', "timestamp") AS DATE) AS log_date, count(*) AS rows
FROM logs GROUP BY ALL
