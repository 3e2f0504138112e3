-- Every stored feature row: key, feature time and the seven registered features.
SELECT property_id, feature_timestamp, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate
FROM property_features_daily
