-- uses: log_events
WITH gaps AS (
    SELECT uid, access_time, en, access_time - lag(access_time) OVER (PARTITION BY uid ORDER BY access_time) AS gap
    FROM log_events
)
SELECT uid, min(access_time) AS start_ms, max(access_time) AS end_ms, count(*) AS event_count,
       count(*) FILTER (en = 'e_pv') AS page_views
FROM (SELECT *, count(*) FILTER (gap > 120000) OVER (PARTITION BY uid ORDER BY access_time) AS session_no FROM gaps)
GROUP BY uid, session_no
