WITH views AS (
  SELECT DISTINCT user_id, property_id, timestamp FROM pv_log
  WHERE user_id IS NOT NULL AND timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
), pairs AS (
  SELECT a.property_id, b.property_id AS related_id, count(DISTINCT a.user_id) AS users
  FROM views a JOIN views b ON a.user_id = b.user_id AND a.property_id <> b.property_id
    AND b.timestamp BETWEEN a.timestamp - INTERVAL 30 MINUTE AND a.timestamp + INTERVAL 30 MINUTE
  GROUP BY ALL
), related AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY users DESC, related_id) <= 10
), seen AS (
  SELECT DISTINCT user_id, property_id FROM views
), scored AS (
  SELECT s.user_id, r.related_id AS property_id, sum(r.users)::BIGINT AS score
  FROM seen s JOIN related r USING (property_id)
  WHERE r.related_id IN (SELECT property_id FROM property_master)
    AND NOT EXISTS (SELECT 1 FROM seen t WHERE t.user_id = s.user_id AND t.property_id = r.related_id)
  GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, property_id) AS position, property_id, score
FROM scored
QUALIFY position <= 10
