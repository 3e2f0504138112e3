-- Rows of 2025-04-13 stored as day 2025-04-14, stamped with the load instant.
SELECT DATE '2025-04-14' AS event_date, TIMESTAMPTZ '2025-04-14 03:00:00+00' AS feature_timestamp,
       property_id, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate, popularity_score
FROM property_features_daily
WHERE event_date = DATE '2025-04-13'
