-- The stored master after a reload: the new rows, unchanged.
SELECT property_id, rent, walk_min, age_years, area_m2, layout, city, ward FROM property_master
