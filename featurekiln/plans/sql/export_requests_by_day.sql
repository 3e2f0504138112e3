-- Per Asia/Tokyo export date: export requests, how many succeed, find no rows or
-- carry an unknown mode, and the rows the successful ones export.
WITH resolved AS (
    WITH req AS (
        SELECT request_id, coalesce(lower(fetch_source), 'bq') AS mode,
               CAST(timezone('Asia/Tokyo', requested_at) AS DATE) AS export_date,
               entity_keys, export_prefix,
               entity_keys IS NULL OR regexp_replace(entity_keys, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '' AS blank
        FROM export_requests
    ), day_rows AS (
        SELECT event_date, count(*) AS n FROM property_features_daily GROUP BY event_date
    ), snap AS (
        SELECT event_date, property_id FROM property_features_daily
        GROUP BY event_date, property_id HAVING count(*) = 1
    ), listed AS (
        SELECT request_id, export_date,
               unnest(list_filter(
                   list_transform(string_split(entity_keys, ','),
                                  lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                   lambda x: x <> '')) AS property_id
        FROM req WHERE mode = 'online' AND NOT blank
    ), found AS (
        SELECT l.request_id, count(*) AS n
        FROM listed l JOIN snap s ON s.event_date = l.export_date AND s.property_id = l.property_id
        GROUP BY l.request_id
    ), snap_size AS (
        SELECT event_date, count(*) AS n FROM snap GROUP BY event_date
    ), counted AS (
        SELECT r.*,
               CASE WHEN r.mode = 'bq' THEN coalesce(d.n, 0)
                    WHEN r.mode = 'online' AND r.blank THEN coalesce(z.n, 0)
                    WHEN r.mode = 'online' THEN coalesce(f.n, 0)
               END::BIGINT AS rows
        FROM req r
        LEFT JOIN day_rows d ON d.event_date = r.export_date
        LEFT JOIN snap_size z ON z.event_date = r.export_date
        LEFT JOIN found f ON f.request_id = r.request_id
    )
    SELECT request_id, mode, export_date,
           coalesce(regexp_replace(export_prefix, '^/+|/+$', '', 'g'), 'exports')
             || '/property_features_' || strftime(export_date, '%Y%m%d') || '.csv' AS file_name,
           rows,
           CASE WHEN mode NOT IN ('bq', 'online') THEN 'unknown_mode'
                WHEN rows = 0 THEN 'no_rows' ELSE 'ok' END AS outcome
    FROM counted
)
SELECT export_date, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'no_rows') AS no_rows,
       count(*) FILTER (WHERE outcome = 'unknown_mode') AS unknown_mode,
       coalesce(sum(rows) FILTER (WHERE outcome = 'ok'), 0)::BIGINT AS rows_exported
FROM resolved GROUP BY export_date
