-- One row per decodable status-200 reply with the seven registered features;
-- the last entry of a repeated name wins, absent or empty values are NULL.
WITH ok AS (
    SELECT response_id, property_id, body FROM fetch_responses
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
)
SELECT ok.response_id, ok.property_id, w.rent, w.walk_min, w.age_years, w.area_m2, w.ctr, w.fav_rate, w.inquiry_rate
FROM ok LEFT JOIN wide w USING (response_id)
WHERE ok.response_id NOT IN (SELECT response_id FROM bad)
