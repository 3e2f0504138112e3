-- The stored page-view log: every raw row with its UTC day.
SELECT property_id, user_id, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS log_date
FROM pv_log
