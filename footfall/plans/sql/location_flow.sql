-- uses: history_by_level
SELECT event_date, country, province, city, count(*) FILTER (en = 'e_l') AS nu, count(DISTINCT uid) AS uv,
       count(*) FILTER (en = 'e_pv') AS pv, count(DISTINCT sid) AS sn, count(sid) FILTER (session_size = 1) AS bounces
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_date, country, province, city, sid) AS session_size
    FROM history_by_level
)
GROUP BY ALL
