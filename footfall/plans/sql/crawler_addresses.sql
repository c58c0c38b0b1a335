WITH views AS (
    SELECT ip, uid, access_time, count(*) OVER (PARTITION BY ip ORDER BY access_time RANGE 59999 PRECEDING) AS recent
    FROM event_log WHERE en = 'e_pv'
)
SELECT ip, max(recent) AS peak_views, first(access_time ORDER BY recent DESC, access_time) AS peak_ms,
       count(*) AS page_views, count(DISTINCT uid) AS visitors
FROM views GROUP BY ip HAVING max(recent) >= 20
