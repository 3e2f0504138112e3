-- Newest export among days 2025-04-10..13 that have rows, read back.
SELECT property_id, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate
FROM property_features_daily
WHERE event_date = (
    SELECT max(event_date) FROM property_features_daily
    WHERE event_date BETWEEN DATE '2025-04-10' AND DATE '2025-04-13'
)
