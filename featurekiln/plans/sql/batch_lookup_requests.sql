-- Snapshot rows of every key of every online export request, each request
-- reading the snapshot of its Asia/Tokyo date; missing keys skipped.
WITH
    req AS (
        SELECT request_id, CAST(timezone('Asia/Tokyo', requested_at) AS DATE) AS day, entity_keys,
               entity_keys IS NULL OR regexp_replace(entity_keys, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '' AS blank
        FROM export_requests
        WHERE coalesce(lower(fetch_source), 'bq') = 'online'
    ),
    lists AS (
        SELECT request_id, day,
               list_filter(
                   list_transform(string_split(entity_keys, ','),
                                  lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                   lambda x: x <> '') AS keys
        FROM req WHERE NOT blank
    ),
    day_keys AS (
        SELECT event_date AS day, property_id,
               row_number() OVER (PARTITION BY event_date ORDER BY property_id) AS position
        FROM (SELECT DISTINCT event_date, property_id FROM property_features_daily)
    ),
    keys AS (
        SELECT request_id, day, CAST(generate_subscripts(keys, 1) AS BIGINT) AS position,
               unnest(keys) AS property_id
        FROM lists
        UNION ALL
        SELECT r.request_id, r.day, k.position, k.property_id
        FROM req r JOIN day_keys k ON k.day = r.day
        WHERE r.blank
    ),
    snap AS (
        SELECT event_date AS day, property_id, any_value(rent) AS rent, any_value(walk_min) AS walk_min,
               any_value(age_years) AS age_years, any_value(area_m2) AS area_m2, any_value(ctr) AS ctr,
               any_value(fav_rate) AS fav_rate, any_value(inquiry_rate) AS inquiry_rate
        FROM property_features_daily
        GROUP BY event_date, property_id
        HAVING count(*) = 1
    )
SELECT k.request_id, k.position, k.property_id, s.rent, s.walk_min, s.age_years, s.area_m2,
       s.ctr, s.fav_rate, s.inquiry_rate
FROM keys k JOIN snap s ON s.day = k.day AND s.property_id = k.property_id
