WITH pv AS (
  SELECT user_id, property_id, count(*) AS n FROM pv_log
  WHERE user_id IS NOT NULL AND timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY ALL
), actions AS (
  SELECT user_id, count(*) FILTER (action = 'favorite') AS favorites, count(*) FILTER (action = 'inquiry') AS inquiries
  FROM favorite_log WHERE user_id IS NOT NULL AND timestamp >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY ALL
), listings AS (
  SELECT * FROM property_master QUALIFY count(*) OVER (PARTITION BY property_id) = 1
), viewed AS (
  SELECT user_id, sum(n)::BIGINT AS page_views, count(*) AS viewed_listings,
    avg(rent) AS mean_rent, avg(walk_min) AS mean_walk_min, avg(area_m2) AS mean_area_m2
  FROM pv LEFT JOIN listings USING (property_id) GROUP BY user_id
)
SELECT DATE '2025-04-14' AS event_date, user_id, coalesce(page_views, 0), coalesce(viewed_listings, 0),
  coalesce(favorites, 0), coalesce(inquiries, 0), mean_rent, mean_walk_min, mean_area_m2
FROM viewed FULL JOIN actions USING (user_id)
