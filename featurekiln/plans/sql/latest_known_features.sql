WITH days AS (
  SELECT * FROM property_features_daily WHERE event_date <= DATE '2025-04-14'
  QUALIFY count(*) OVER (PARTITION BY event_date, property_id) = 1
)
SELECT property_id, max(event_date) AS last_date,
  arg_max(rent, event_date) FILTER (rent IS NOT NULL) AS rent,
  arg_max(walk_min, event_date) FILTER (walk_min IS NOT NULL) AS walk_min,
  arg_max(age_years, event_date) FILTER (age_years IS NOT NULL) AS age_years,
  arg_max(area_m2, event_date) FILTER (area_m2 IS NOT NULL) AS area_m2,
  arg_max(ctr, event_date) FILTER (ctr IS NOT NULL) AS ctr,
  arg_max(fav_rate, event_date) FILTER (fav_rate IS NOT NULL) AS fav_rate,
  arg_max(inquiry_rate, event_date) FILTER (inquiry_rate IS NOT NULL) AS inquiry_rate
FROM days GROUP BY property_id
