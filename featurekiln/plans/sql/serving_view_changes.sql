-- Keys added, removed or changed between the snapshots of 2025-04-13 and 2025-04-14.
WITH snap AS (
    SELECT event_date, property_id, any_value(rent) AS rent, any_value(walk_min) AS walk_min,
           any_value(age_years) AS age_years, any_value(area_m2) AS area_m2, any_value(ctr) AS ctr,
           any_value(fav_rate) AS fav_rate, any_value(inquiry_rate) AS inquiry_rate
    FROM property_features_daily
    WHERE event_date IN (DATE '2025-04-13', DATE '2025-04-14')
    GROUP BY event_date, property_id
    HAVING count(*) = 1
), o AS (SELECT * FROM snap WHERE event_date = DATE '2025-04-13'),
   n AS (SELECT * FROM snap WHERE event_date = DATE '2025-04-14')
SELECT coalesce(o.property_id, n.property_id) AS property_id,
       CASE WHEN o.property_id IS NULL THEN 'added'
            WHEN n.property_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.property_id = n.property_id
WHERE o.property_id IS NULL OR n.property_id IS NULL
   OR o.rent IS DISTINCT FROM n.rent OR o.walk_min IS DISTINCT FROM n.walk_min
   OR o.age_years IS DISTINCT FROM n.age_years OR o.area_m2 IS DISTINCT FROM n.area_m2
   OR o.ctr IS DISTINCT FROM n.ctr OR o.fav_rate IS DISTINCT FROM n.fav_rate
   OR o.inquiry_rate IS DISTINCT FROM n.inquiry_rate
