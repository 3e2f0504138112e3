-- Rent per square metre of every listing against the median of its ward.
WITH
    rated AS (
        SELECT property_id, CASE WHEN rent > 0 AND area_m2 > 0 AND isfinite(area_m2) THEN rent / area_m2 END AS unit_rent,
               lower(regexp_replace(city, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS city,
               lower(regexp_replace(ward, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS ward
        FROM property_master
    ),
    wards AS (
        SELECT city, ward, count(unit_rent) AS peers, median(unit_rent) AS median_unit_rent
        FROM rated
        GROUP BY city, ward
    )
SELECT r.property_id, r.unit_rent, w.peers, w.median_unit_rent, r.unit_rent / w.median_unit_rent AS relative_rent
FROM rated r LEFT JOIN wards w ON r.city = w.city AND r.ward = w.ward
