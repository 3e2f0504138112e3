-- Lookup snapshot of day 2025-04-14: keys with exactly one row that day.
SELECT property_id, any_value(rent) AS rent, any_value(walk_min) AS walk_min,
       any_value(age_years) AS age_years, any_value(area_m2) AS area_m2, any_value(ctr) AS ctr,
       any_value(fav_rate) AS fav_rate, any_value(inquiry_rate) AS inquiry_rate
FROM property_features_daily
WHERE event_date = DATE '2025-04-14'
GROUP BY property_id
HAVING count(*) = 1
