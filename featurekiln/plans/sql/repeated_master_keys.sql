-- Master keys with more than one row, and how many distinct rows they hold.
WITH copies AS (
    SELECT property_id, count(*) AS n FROM property_master
    GROUP BY property_id, rent, walk_min, age_years, area_m2, layout, city, ward
)
SELECT property_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM copies GROUP BY property_id HAVING sum(n) > 1
