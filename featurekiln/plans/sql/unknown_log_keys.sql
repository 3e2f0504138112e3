-- Log keys absent from the master, per log, with row count and time span.
WITH logs AS (
    SELECT 'search_log' AS log, property_id, "timestamp" FROM search_log
    UNION ALL SELECT 'pv_log', property_id, "timestamp" FROM pv_log
    UNION ALL SELECT 'favorite_log', property_id, "timestamp" FROM favorite_log
)
SELECT log, property_id, count(*) AS rows, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM logs
WHERE property_id NOT IN (SELECT property_id FROM property_master)
GROUP BY log, property_id
