WITH logs AS (
  SELECT 'search_log' AS log, search_id, property_id, query, rank, NULL::VARCHAR AS user_id, NULL::VARCHAR AS action, timestamp FROM search_log
  UNION ALL SELECT 'pv_log', NULL, property_id, NULL, NULL, user_id, NULL, timestamp FROM pv_log
  UNION ALL SELECT 'favorite_log', NULL, property_id, NULL, NULL, user_id,
    CASE WHEN regexp_matches(action, '^[\s　]*(?i:favorite)[\s　]*$') THEN 'favorite'
         WHEN regexp_matches(action, '^[\s　]*(?i:inquiry)[\s　]*$') THEN 'inquiry' ELSE action END, timestamp FROM favorite_log
)
SELECT DISTINCT * FROM logs WHERE timestamp <= TIMESTAMPTZ '2025-04-14 03:00:00+00'
