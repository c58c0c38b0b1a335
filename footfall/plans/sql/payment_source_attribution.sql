-- uses: history
WITH touches AS (
    SELECT uid, access_time, lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) AS host
    FROM event_log WHERE en = 'e_pv' AND host NOT IN ('', 'shop.example')
)
SELECT event_date, CASE WHEN p.access_time - t.access_time <= 604800000 THEN host ELSE '(direct)' END AS source_host,
       count(*) AS payments, count(DISTINCT p.uid) AS payers
FROM (SELECT * FROM history WHERE en = 'e_pay') p
ASOF LEFT JOIN touches t ON p.uid = t.uid AND p.access_time >= t.access_time
GROUP BY ALL
