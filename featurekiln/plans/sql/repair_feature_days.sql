WITH different AS (
  SELECT DISTINCT * FROM property_features_daily
), newest AS (
  SELECT *, rank() OVER (PARTITION BY event_date, property_id ORDER BY feature_timestamp DESC NULLS LAST) AS place FROM different
)
SELECT * EXCLUDE (place) FROM newest WHERE place = 1
QUALIFY count(*) OVER (PARTITION BY event_date, property_id) = 1
