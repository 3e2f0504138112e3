-- Listed keys of every export request: split on commas, white space stripped
-- from both ends of each entry, empty entries dropped, 1-based positions.
WITH lists AS (
    SELECT request_id,
           list_filter(
               list_transform(string_split(entity_keys, ','),
                              lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
               lambda x: x <> '') AS keys
    FROM export_requests
    WHERE entity_keys IS NOT NULL
)
SELECT request_id, CAST(generate_subscripts(keys, 1) AS BIGINT) AS position, unnest(keys) AS property_id
FROM lists
