-- Impressions of each search rank since 2025-03-17, and the page views credited to them: each view
-- to the newest impression of its listing at most 30 minutes older, the smallest rank first.
WITH
    shown AS (SELECT property_id, "timestamp" AS moment, rank FROM search_log WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00'),
    moments AS (SELECT property_id, moment, min(rank) AS rank FROM shown GROUP BY property_id, moment),
    viewed AS (SELECT property_id, "timestamp" AS moment FROM pv_log WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00'),
    credited AS (
        SELECT m.rank
        FROM viewed v ASOF JOIN moments m ON v.property_id = m.property_id AND v.moment >= m.moment
        WHERE v.moment <= m.moment + INTERVAL 30 MINUTE
    ),
    counts AS (SELECT rank, 1 AS shown, 0 AS viewed FROM shown UNION ALL SELECT rank, 0, 1 FROM credited)
SELECT rank, CAST(sum(shown) AS BIGINT) AS impressions, CAST(sum(viewed) AS BIGINT) AS page_views, sum(viewed) / sum(shown) AS ctr
FROM counts
GROUP BY rank
