-- uses: history
WITH sessions AS (SELECT sid, count(*) = 1 AS bounced, bool_or(en = 'e_ord') AS ordered FROM event_log GROUP BY sid),
views AS (
    SELECT page, sid, lag(page) OVER in_order IS NULL AS lands, lead(page) OVER in_order IS NULL AS leaves
    FROM history WHERE page IS NOT NULL AND sid IS NOT NULL
    WINDOW in_order AS (PARTITION BY sid ORDER BY access_time, uid)
)
SELECT page, count(*) AS page_views, count(*) FILTER (lands) AS landings, count(*) FILTER (leaves) AS exits,
       count(*) FILTER (lands AND bounced) AS bounces, count(*) FILTER (lands AND ordered) AS ordering_sessions
FROM views LEFT JOIN sessions USING (sid) GROUP BY page
