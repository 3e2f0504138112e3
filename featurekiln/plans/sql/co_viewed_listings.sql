WITH views AS (
  SELECT DISTINCT user_id, property_id, timestamp FROM pv_log
  WHERE user_id IS NOT NULL AND timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
), pairs AS (
  SELECT a.property_id, b.property_id AS related_id, count(DISTINCT a.user_id) AS users
  FROM views a JOIN views b ON a.user_id = b.user_id AND a.property_id <> b.property_id
    AND b.timestamp BETWEEN a.timestamp - INTERVAL 30 MINUTE AND a.timestamp + INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT property_id, row_number() OVER (PARTITION BY property_id ORDER BY users DESC, related_id) AS position, related_id, users
FROM pairs
QUALIFY position <= 10
