-- Every stored day rebuilt from the logs of its 29 UTC days, and compared column by column.
WITH days AS (
    SELECT DISTINCT event_date FROM property_features_daily
), listings AS (
    SELECT * FROM property_master QUALIFY count(*) OVER (PARTITION BY property_id) = 1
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
    FROM days d CROSS JOIN listings m
    LEFT JOIN imp ON imp.event_date = d.event_date AND imp.property_id = m.property_id
    LEFT JOIN pv ON pv.event_date = d.event_date AND pv.property_id = m.property_id
    LEFT JOIN act ON act.event_date = d.event_date AND act.property_id = m.property_id
), rebuilt AS (
    SELECT *, 0.4::DOUBLE * coalesce(ctr, 0) + 0.2::DOUBLE * coalesce(fav_rate, 0)
         + 0.2::DOUBLE * coalesce(inquiry_rate, 0) AS popularity_score
    FROM rates
), stored AS (
    SELECT * FROM property_features_daily QUALIFY count(*) OVER (PARTITION BY event_date, property_id) = 1
), compared AS (
    SELECT event_date, 'rent' AS column_name, s.rent::DOUBLE AS old, r.rent::DOUBLE AS new FROM stored s JOIN rebuilt r USING (event_date, property_id)
    UNION ALL
    SELECT event_date, 'walk_min' AS column_name, s.walk_min::DOUBLE AS old, r.walk_min::DOUBLE AS new FROM stored s JOIN rebuilt r USING (event_date, property_id)
    UNION ALL
    SELECT event_date, 'age_years' AS column_name, s.age_years::DOUBLE AS old, r.age_years::DOUBLE AS new FROM stored s JOIN rebuilt r USING (event_date, property_id)
    UNION ALL
    SELECT event_date, 'area_m2' AS column_name, s.area_m2::DOUBLE AS old, r.area_m2::DOUBLE AS new FROM stored s JOIN rebuilt r USING (event_date, property_id)
    UNION ALL
    SELECT event_date, 'ctr' AS column_name, s.ctr::DOUBLE AS old, r.ctr::DOUBLE AS new FROM stored s JOIN rebuilt r USING (event_date, property_id)
    UNION ALL
    SELECT event_date, 'fav_rate' AS column_name, s.fav_rate::DOUBLE AS old, r.fav_rate::DOUBLE AS new FROM stored s JOIN rebuilt r USING (event_date, property_id)
    UNION ALL
    SELECT event_date, 'inquiry_rate' AS column_name, s.inquiry_rate::DOUBLE AS old, r.inquiry_rate::DOUBLE AS new FROM stored s JOIN rebuilt r USING (event_date, property_id)
    UNION ALL
    SELECT event_date, 'popularity_score' AS column_name, s.popularity_score::DOUBLE AS old, r.popularity_score::DOUBLE AS new FROM stored s JOIN rebuilt r USING (event_date, property_id)
)
SELECT d.event_date, c.column_name, count(x.event_date) AS compared,
  count(*) FILTER (x.event_date IS NOT NULL AND (old IS NOT DISTINCT FROM new OR abs(old - new) <= 1e-9)) AS same,
  count(*) FILTER (old IS DISTINCT FROM new AND abs(old - new) > 1e-9) AS different,
  count(*) FILTER (old IS NOT NULL AND new IS NULL) AS only_stored,
  count(*) FILTER (old IS NULL AND new IS NOT NULL) AS only_rebuilt
FROM days d CROSS JOIN (SELECT unnest(['rent', 'walk_min', 'age_years', 'area_m2', 'ctr', 'fav_rate', 'inquiry_rate', 'popularity_score']) AS column_name) c
LEFT JOIN compared x ON x.event_date = d.event_date AND x.column_name = c.column_name
GROUP BY ALL
