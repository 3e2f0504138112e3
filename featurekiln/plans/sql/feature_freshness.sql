-- Per distinct master listing: newest stored feature day up to 2025-04-14, days
-- it lags that date, and whether that day holds exactly one row for it.
WITH per_key AS (
    SELECT property_id, max(event_date) AS last_feature_date,
           count(*) FILTER (WHERE event_date = DATE '2025-04-14') AS today
    FROM property_features_daily
    WHERE event_date <= DATE '2025-04-14'
    GROUP BY property_id
)
SELECT m.property_id, p.last_feature_date,
       (DATE '2025-04-14' - p.last_feature_date)::BIGINT AS days_behind,
       coalesce(p.today, 0) = 1 AS served_today
FROM (SELECT DISTINCT property_id FROM property_master) m
LEFT JOIN per_key p USING (property_id)
