-- Kolmogorov-Smirnov distance of each feature between a stored day and the stored day before.
WITH long AS (
    SELECT event_date, unnest([
        {'feature': 'rent', 'value': rent::DOUBLE}, {'feature': 'walk_min', 'value': walk_min::DOUBLE},
        {'feature': 'age_years', 'value': age_years::DOUBLE}, {'feature': 'area_m2', 'value': area_m2},
        {'feature': 'ctr', 'value': ctr}, {'feature': 'fav_rate', 'value': fav_rate},
        {'feature': 'inquiry_rate', 'value': inquiry_rate}], recursive := true)
    FROM property_features_daily
), days AS (
    SELECT event_date, lag(event_date) OVER (ORDER BY event_date) AS previous_date
    FROM (SELECT DISTINCT event_date FROM property_features_daily)
), points AS (
    SELECT DISTINCT d.event_date, d.previous_date, l.feature, l.value
    FROM days d JOIN long l ON l.event_date IN (d.event_date, d.previous_date)
    WHERE l.value IS NOT NULL
), shares AS (
    SELECT p.event_date, p.feature, p.value,
           count(*) FILTER (WHERE l.event_date = p.event_date AND l.value <= p.value)
             / nullif(count(*) FILTER (WHERE l.event_date = p.event_date), 0) AS now,
           count(*) FILTER (WHERE l.event_date = p.previous_date AND l.value <= p.value)
             / nullif(count(*) FILTER (WHERE l.event_date = p.previous_date), 0) AS before
    FROM points p JOIN long l ON l.feature = p.feature AND l.event_date IN (p.event_date, p.previous_date)
    WHERE l.value IS NOT NULL
    GROUP BY ALL
), distances AS (
    SELECT event_date, feature, max(abs(now - before)) AS distance FROM shares GROUP BY ALL
)
SELECT l.event_date, l.feature, count(*) AS rows, count(*) FILTER (WHERE l.value IS NULL) AS nulls,
       d.previous_date, x.distance
FROM long l JOIN days d USING (event_date) LEFT JOIN distances x ON x.event_date = l.event_date AND x.feature = l.feature
GROUP BY ALL
