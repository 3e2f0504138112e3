-- First three rows of day 2025-04-14 in ascending key order.
SELECT row_number() OVER (ORDER BY property_id) AS position,
       property_id, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate
FROM property_features_daily
WHERE event_date = DATE '2025-04-14'
ORDER BY property_id
LIMIT 3
