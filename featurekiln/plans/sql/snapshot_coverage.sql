-- Per stored day: feature rows, distinct listings, listings with exactly one row
-- (served by the lookup snapshot), listings with several rows, and the served share.
WITH per_key AS (
    SELECT event_date, property_id, count(*) AS n
    FROM property_features_daily GROUP BY event_date, property_id
)
SELECT event_date, sum(n)::BIGINT AS rows, count(*) AS listings,
       count(*) FILTER (WHERE n = 1) AS served, count(*) FILTER (WHERE n > 1) AS rejected,
       (count(*) FILTER (WHERE n = 1))::DOUBLE / count(*) AS served_share
FROM per_key GROUP BY event_date
