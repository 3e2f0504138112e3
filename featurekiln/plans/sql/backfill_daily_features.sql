-- Feature rows of every day d from 2025-03-29 to 2025-04-14, each counting log
-- rows whose UTC date lies in [d - 28, d].
WITH days AS (
    SELECT CAST(d AS DATE) AS event_date
    FROM generate_series(TIMESTAMP '2025-03-29', TIMESTAMP '2025-04-14', INTERVAL 1 DAY) AS t(d)
), imp AS (
    SELECT d.event_date, s.property_id, count(*) AS n
    FROM days d JOIN search_log s
      ON CAST(timezone('UTC', s."timestamp") AS DATE) BETWEEN d.event_date - 28 AND d.event_date
    GROUP BY ALL
), pv AS (
    SELECT d.event_date, s.property_id, count(*) AS n
    FROM days d JOIN pv_log s
      ON CAST(timezone('UTC', s."timestamp") AS DATE) BETWEEN d.event_date - 28 AND d.event_date
    GROUP BY ALL
), act AS (
    SELECT d.event_date, s.property_id,
           count(*) FILTER (WHERE s.action = 'favorite') AS fav,
           count(*) FILTER (WHERE s.action = 'inquiry') AS inq
    FROM days d JOIN favorite_log s
      ON CAST(timezone('UTC', s."timestamp") AS DATE) BETWEEN d.event_date - 28 AND d.event_date
    GROUP BY ALL
), rates AS (
    SELECT d.event_date, m.*,
           pv.n::DOUBLE / NULLIF(imp.n, 0) AS ctr,
           act.fav::DOUBLE / NULLIF(imp.n, 0) AS fav_rate,
           act.inq::DOUBLE / NULLIF(imp.n, 0) AS inquiry_rate
    FROM days d CROSS JOIN property_master m
    LEFT JOIN imp ON imp.event_date = d.event_date AND imp.property_id = m.property_id
    LEFT JOIN pv ON pv.event_date = d.event_date AND pv.property_id = m.property_id
    LEFT JOIN act ON act.event_date = d.event_date AND act.property_id = m.property_id
)
SELECT event_date, timezone('UTC', CAST(event_date AS TIMESTAMP)) AS feature_timestamp,
       property_id, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate,
       0.4::DOUBLE * coalesce(ctr, 0) + 0.2::DOUBLE * coalesce(fav_rate, 0)
         + 0.2::DOUBLE * coalesce(inquiry_rate, 0) AS popularity_score
FROM rates
