-- Final streamed activity counts: the trailing 28-day window counts of
-- 2025-04-14 (from 2025-03-17 00:00 UTC, no upper bound), NULL when a log has
-- no window row for the key.
WITH imp AS (
    SELECT property_id, count(*) AS impressions
    FROM search_log WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY property_id
), pv AS (
    SELECT property_id, count(*) AS page_views
    FROM pv_log WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY property_id
), act AS (
    SELECT property_id, count(*) AS action_rows,
           count(*) FILTER (WHERE action = 'favorite') AS favorites,
           count(*) FILTER (WHERE action = 'inquiry') AS inquiries
    FROM favorite_log WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY property_id
), keys AS (
    SELECT property_id FROM imp UNION SELECT property_id FROM pv UNION SELECT property_id FROM act
)
SELECT k.property_id, imp.impressions, pv.page_views, act.action_rows, act.favorites, act.inquiries
FROM keys k
LEFT JOIN imp USING (property_id)
LEFT JOIN pv USING (property_id)
LEFT JOIN act USING (property_id)
