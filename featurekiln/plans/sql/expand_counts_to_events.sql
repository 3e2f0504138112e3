-- Log rows made from activity counts with clock 2025-04-15 00:00 UTC: counts of
-- known kinds expand to n = 1..count, timed (n mod 14) days before the clock.
WITH made AS (
    SELECT property_id, kind, unnest(generate_series(1, event_count)) AS n
    FROM activity_counts
    WHERE event_count >= 1 AND kind IN ('impression', 'page_view', 'favorite', 'inquiry')
)
SELECT CASE kind WHEN 'impression' THEN 'search_log' WHEN 'page_view' THEN 'pv_log' ELSE 'favorite_log' END AS log,
       property_id, n,
       CASE WHEN kind = 'impression' THEN 's-' || property_id || '-' || n END AS search_id,
       CASE WHEN kind = 'impression' THEN 'tokyo chintai' END AS query,
       CASE WHEN kind = 'impression' THEN n % 10 END AS rank,
       CASE WHEN kind <> 'impression' THEN 'u' || (n % 50) END AS user_id,
       CASE WHEN kind IN ('favorite', 'inquiry') THEN kind END AS action,
       to_timestamp(epoch(TIMESTAMPTZ '2025-04-15 00:00:00+00') - (n % 14) * 86400) AS "timestamp"
FROM made
