-- Listing-days with more than one stored row, and how many distinct rows they hold.
WITH copies AS (
    SELECT event_date, property_id, count(*) AS n
    FROM property_features_daily
    GROUP BY event_date, feature_timestamp, property_id, rent, walk_min, age_years, area_m2,
             ctr, fav_rate, inquiry_rate, popularity_score
)
SELECT event_date, property_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM copies GROUP BY event_date, property_id HAVING sum(n) > 1
