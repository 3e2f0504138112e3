-- Rows per (listing, activity kind, UTC hour) of the three activity logs.
WITH logs AS (
    SELECT property_id, 'impression' AS kind, "timestamp" FROM search_log
    UNION ALL SELECT property_id, 'page_view', "timestamp" FROM pv_log
    UNION ALL SELECT property_id,
                     CASE WHEN action = 'favorite' THEN 'favorite'
                          WHEN action = 'inquiry' THEN 'inquiry'
                          ELSE 'other_action' END,
                     "timestamp"
              FROM favorite_log
)
SELECT property_id, kind, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour_start,
       count(*) AS events
FROM logs GROUP BY ALL
