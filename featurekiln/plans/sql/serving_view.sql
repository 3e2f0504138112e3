-- Serving view of day 2025-04-14: every row of that day, key and seven features.
SELECT property_id, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate
FROM property_features_daily
WHERE event_date = DATE '2025-04-14'
