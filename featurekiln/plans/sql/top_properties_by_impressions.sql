-- The 100 listings with most impressions since 2025-03-17 00:00 UTC, ties by key.
WITH counts AS (
    SELECT property_id, count(*) AS impressions FROM search_log
    WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY property_id
)
SELECT row_number() OVER (ORDER BY impressions DESC, property_id) AS position, property_id, impressions
FROM counts
ORDER BY impressions DESC, property_id
LIMIT 100
