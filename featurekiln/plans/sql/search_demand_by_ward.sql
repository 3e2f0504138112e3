-- Searches since 2025-03-17 whose query names a ward, per ward of the listing master.
WITH wards AS (
    SELECT lower(trim(ward, ' ' || chr(9) || chr(10) || chr(13) || chr(12288))) AS ward, count(DISTINCT property_id) AS listings
    FROM property_master
    WHERE trim(ward, ' ' || chr(9) || chr(10) || chr(13) || chr(12288)) <> ''
    GROUP BY 1
), demand AS (
    SELECT w.ward, count(DISTINCT s.search_id) AS searches
    FROM wards w JOIN search_log s ON contains(lower(s.query), w.ward)
    WHERE s."timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00'
    GROUP BY 1
)
SELECT ward, coalesce(searches, 0) AS searches, listings, coalesce(searches, 0) / listings AS searches_per_listing
FROM wards LEFT JOIN demand USING (ward)
