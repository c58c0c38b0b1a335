-- uses: history
WITH moves AS (
    SELECT page AS from_page, lead(page) OVER in_order AS to_page, lead(access_time) OVER in_order - access_time AS stay
    FROM history WHERE page IS NOT NULL AND sid IS NOT NULL
    WINDOW in_order AS (PARTITION BY sid ORDER BY access_time, uid)
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share,
       avg(stay) AS avg_stay_ms
FROM moves WHERE to_page IS NOT NULL GROUP BY from_page, to_page
