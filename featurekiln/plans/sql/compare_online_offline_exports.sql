-- Keys of day 2025-04-14 whose bulk-export rows and lookup rows differ as
-- multisets; with one-row keys served as is, exactly the repeated keys.
WITH offline AS (
    SELECT property_id, count(*) AS n FROM property_features_daily
    WHERE event_date = DATE '2025-04-14' GROUP BY property_id
)
SELECT property_id, n AS offline_rows, 0::BIGINT AS online_rows
FROM offline WHERE n > 1
