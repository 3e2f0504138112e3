-- Distinct signed-in viewers per listing since 2025-03-17 00:00 UTC.
SELECT property_id, count(DISTINCT user_id) AS viewers
FROM pv_log
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' AND user_id IS NOT NULL
GROUP BY property_id
