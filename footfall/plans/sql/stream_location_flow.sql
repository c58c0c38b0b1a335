-- uses: stream_enrich
WITH levels AS (
    SELECT *, unnest(list_distinct([['all', 'all'], [province, 'all'], [province, city]])) AS place FROM stream_enrich
)
SELECT event_date, country, place[1] AS province, place[2] AS city, count(*) FILTER (en = 'e_l') AS nu,
       count(DISTINCT uid) AS uv, count(*) FILTER (en = 'e_pv') AS pv, count(DISTINCT sid) AS sn,
       count(sid) FILTER (session_size = 1) AS bounces
FROM (SELECT *, count(*) OVER (PARTITION BY event_date, country, place, sid) AS session_size FROM levels)
GROUP BY event_date, country, place
