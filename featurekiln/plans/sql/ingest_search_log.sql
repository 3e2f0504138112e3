-- The stored search log: every raw row with its UTC day.
SELECT search_id, property_id, query, rank, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS log_date
FROM search_log
