WITH moments AS (
  SELECT DISTINCT property_id, timestamp AS moment FROM search_log
), opened AS (
  SELECT DISTINCT m.property_id, m.moment FROM pv_log v ASOF JOIN moments m ON v.property_id = m.property_id AND v.timestamp >= m.moment
  WHERE v.timestamp <= m.moment + INTERVAL 30 MINUTE
), days AS (
  SELECT * FROM property_features_daily QUALIFY count(*) OVER (PARTITION BY event_date, property_id) = 1
), shown AS (
  SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM search_log
)
SELECT s.search_id, s.property_id, s.query, s.rank, s.timestamp, o.moment IS NOT NULL AS opened, d.event_date AS feature_date,
  d.rent, d.walk_min, d.age_years, d.area_m2, d.ctr, d.fav_rate, d.inquiry_rate
FROM shown s
ASOF LEFT JOIN days d ON s.property_id = d.property_id AND s.day > d.event_date
LEFT JOIN opened o ON o.property_id = s.property_id AND o.moment = s.timestamp
