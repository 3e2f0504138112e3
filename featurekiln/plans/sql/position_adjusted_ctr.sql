WITH shown AS (
  SELECT property_id, timestamp AS moment, rank FROM search_log WHERE timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
), moments AS (
  SELECT property_id, moment, min(rank) AS rank FROM shown GROUP BY ALL
), viewed AS (
  SELECT property_id, timestamp AS moment FROM pv_log WHERE timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
), credited AS (
  SELECT v.property_id, m.rank FROM viewed v ASOF JOIN moments m ON v.property_id = m.property_id AND v.moment >= m.moment
  WHERE v.moment <= m.moment + INTERVAL 30 MINUTE
), counts AS (
  SELECT property_id, rank, 1 AS shown, 0 AS viewed FROM shown UNION ALL SELECT property_id, rank, 0, 1 FROM credited
), ranks AS (
  SELECT rank, sum(viewed) / sum(shown) AS ctr FROM counts GROUP BY rank
)
SELECT property_id, sum(shown)::BIGINT AS impressions, sum(viewed)::BIGINT AS page_views, sum(shown * ctr) AS expected_views,
  sum(viewed) / nullif(sum(shown * ctr), 0) AS adjusted_ctr
FROM counts JOIN ranks ON counts.rank IS NOT DISTINCT FROM ranks.rank
GROUP BY property_id
