-- Decodable replies that disagree with the snapshot of their Asia/Tokyo fetch
-- date: absent from it, or any of the seven values differing.
WITH ok AS (
    SELECT response_id, property_id, fetched_at, body FROM fetch_responses
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), entries AS (
    SELECT response_id,
           generate_subscripts(CAST(coalesce(json_extract(body, '$.keyValues.features'), '[]') AS JSON[]), 1) AS entry,
           unnest(CAST(coalesce(json_extract(body, '$.keyValues.features'), '[]') AS JSON[])) AS e
    FROM ok
), bad AS (
    SELECT DISTINCT response_id FROM entries
    WHERE json_extract(e, '$.value') IS NOT NULL AND json_type(json_extract(e, '$.value')) = 'OBJECT'
      AND len(json_keys(json_extract(e, '$.value'))) > 1
), last_entries AS (
    SELECT response_id, json_extract_string(e, '$.name') AS name, e
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY response_id, json_extract_string(e, '$.name') ORDER BY entry DESC) = 1
), wide AS (
    SELECT response_id,
           max(TRY_CAST(json_extract_string(e, '$.value.int64Value') AS BIGINT)) FILTER (WHERE name = 'rent') AS rent,
           max(TRY_CAST(json_extract_string(e, '$.value.int64Value') AS BIGINT)) FILTER (WHERE name = 'walk_min') AS walk_min,
           max(TRY_CAST(json_extract_string(e, '$.value.int64Value') AS BIGINT)) FILTER (WHERE name = 'age_years') AS age_years,
           max(TRY_CAST(json_extract_string(e, '$.value.doubleValue') AS DOUBLE)) FILTER (WHERE name = 'area_m2') AS area_m2,
           max(TRY_CAST(json_extract_string(e, '$.value.doubleValue') AS DOUBLE)) FILTER (WHERE name = 'ctr') AS ctr,
           max(TRY_CAST(json_extract_string(e, '$.value.doubleValue') AS DOUBLE)) FILTER (WHERE name = 'fav_rate') AS fav_rate,
           max(TRY_CAST(json_extract_string(e, '$.value.doubleValue') AS DOUBLE)) FILTER (WHERE name = 'inquiry_rate') AS inquiry_rate
    FROM last_entries GROUP BY response_id
), replies AS (
    SELECT ok.response_id, ok.property_id, CAST(timezone('Asia/Tokyo', ok.fetched_at) AS DATE) AS day,
           w.rent, w.walk_min, w.age_years, w.area_m2, w.ctr, w.fav_rate, w.inquiry_rate
    FROM ok LEFT JOIN wide w USING (response_id)
    WHERE ok.response_id NOT IN (SELECT response_id FROM bad)
), snap AS (
    SELECT event_date, property_id, any_value(rent) AS rent, any_value(walk_min) AS walk_min,
           any_value(age_years) AS age_years, any_value(area_m2) AS area_m2, any_value(ctr) AS ctr,
           any_value(fav_rate) AS fav_rate, any_value(inquiry_rate) AS inquiry_rate
    FROM property_features_daily
    GROUP BY event_date, property_id
    HAVING count(*) = 1
)
SELECT r.response_id, r.property_id,
       CASE WHEN s.property_id IS NULL THEN 'not_in_snapshot' ELSE 'values_differ' END AS reason
FROM replies r LEFT JOIN snap s ON s.event_date = r.day AND s.property_id = r.property_id
WHERE s.property_id IS NULL
   OR r.rent IS DISTINCT FROM s.rent OR r.walk_min IS DISTINCT FROM s.walk_min
   OR r.age_years IS DISTINCT FROM s.age_years OR r.area_m2 IS DISTINCT FROM s.area_m2
   OR r.ctr IS DISTINCT FROM s.ctr OR r.fav_rate IS DISTINCT FROM s.fav_rate
   OR r.inquiry_rate IS DISTINCT FROM s.inquiry_rate
