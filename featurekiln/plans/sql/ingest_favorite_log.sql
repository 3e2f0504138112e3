-- The stored action log: every raw row with its UTC day.
SELECT property_id, user_id, action, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS log_date
FROM favorite_log
