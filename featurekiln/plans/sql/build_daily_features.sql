-- Feature rows of day 2025-04-14: one per master row, 28-day rates, score.
WITH imp AS (
    SELECT property_id, count(*) AS n FROM search_log
    WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY property_id
), pv AS (
    SELECT property_id, count(*) AS n FROM pv_log
    WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY property_id
), act AS (
    SELECT property_id,
           count(*) FILTER (WHERE action = 'favorite') AS fav,
           count(*) FILTER (WHERE action = 'inquiry') AS inq
    FROM favorite_log WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY property_id
), rates AS (
    SELECT m.*,
           pv.n::DOUBLE / NULLIF(imp.n, 0) AS ctr,
           act.fav::DOUBLE / NULLIF(imp.n, 0) AS fav_rate,
           act.inq::DOUBLE / NULLIF(imp.n, 0) AS inquiry_rate
    FROM property_master m
    LEFT JOIN imp USING (property_id)
    LEFT JOIN pv USING (property_id)
    LEFT JOIN act USING (property_id)
)
SELECT DATE '2025-04-14' AS event_date,
       TIMESTAMPTZ '2025-04-14 00:00:00+00' AS feature_timestamp,
       property_id, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate,
       0.4::DOUBLE * coalesce(ctr, 0) + 0.2::DOUBLE * coalesce(fav_rate, 0)
         + 0.2::DOUBLE * coalesce(inquiry_rate, 0) AS popularity_score
FROM rates
