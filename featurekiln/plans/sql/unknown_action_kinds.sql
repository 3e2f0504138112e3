-- Action values other than exactly 'favorite' or 'inquiry', with rows and listings.
SELECT action, count(*) AS rows, count(DISTINCT property_id) AS properties
FROM favorite_log
WHERE action NOT IN ('favorite', 'inquiry')
GROUP BY action
