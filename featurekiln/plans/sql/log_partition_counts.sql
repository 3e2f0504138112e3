-- Rows and distinct listings per UTC day of each activity log.
WITH logs AS (
    SELECT 'search_log' AS log, property_id, "timestamp" FROM search_log
    UNION ALL SELECT 'pv_log', property_id, "timestamp" FROM pv_log
    UNION ALL SELECT 'favorite_log', property_id, "timestamp" FROM favorite_log
)
SELECT log, CAST(timezone('UTC', "timestamp") AS DATE) AS log_date,
       count(*) AS rows, count(DISTINCT property_id) AS properties
FROM logs GROUP BY ALL
