-- Typed entries of every status-200 reply that is a JSON object with no
-- two-tag value; one row per entry of keyValues.features.
WITH ok AS (
    SELECT response_id, body FROM fetch_responses
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), entries AS (
    SELECT response_id,
           CAST(generate_subscripts(CAST(coalesce(json_extract(body, '$.keyValues.features'), '[]') AS JSON[]), 1) AS BIGINT) AS entry,
           unnest(CAST(coalesce(json_extract(body, '$.keyValues.features'), '[]') AS JSON[])) AS e
    FROM ok
), bad AS (
    SELECT DISTINCT response_id FROM entries
    WHERE json_extract(e, '$.value') IS NOT NULL AND json_type(json_extract(e, '$.value')) = 'OBJECT'
      AND len(json_keys(json_extract(e, '$.value'))) > 1
)
SELECT response_id, entry, json_extract_string(e, '$.name') AS name,
       TRY_CAST(json_extract_string(e, '$.value.int64Value') AS BIGINT) AS int_value,
       TRY_CAST(json_extract_string(e, '$.value.doubleValue') AS DOUBLE) AS double_value
FROM entries
WHERE response_id NOT IN (SELECT response_id FROM bad)
