-- Spans of days over which a listing's four attributes stay the same; listing-days stored twice are ignored.
WITH
    daily AS (
        SELECT property_id, event_date, any_value(rent) AS rent, any_value(walk_min) AS walk_min,
               any_value(age_years) AS age_years, any_value(area_m2) AS area_m2
        FROM property_features_daily
        GROUP BY property_id, event_date
        HAVING count(*) = 1
    ),
    numbered AS (
        -- Both numberings advance together exactly while the attributes stay the same.
        SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY event_date)
                  - row_number() OVER (PARTITION BY property_id, rent, walk_min, age_years, area_m2 ORDER BY event_date) AS span
        FROM daily
    )
SELECT property_id, min(event_date) AS valid_from, max(event_date) AS valid_to, count(*) AS days,
       rent, walk_min, age_years, area_m2
FROM numbered
GROUP BY property_id, span, rent, walk_min, age_years, area_m2
