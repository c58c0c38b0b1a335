-- uses: history_by_level
WITH periods AS (
    SELECT country, province, city, uid, sid, en, unnest(['week', 'month', 'season', 'year']) AS date_type,
           unnest([
               event_date - dayofweek(event_date)::INTEGER, date_trunc('month', event_date)::DATE,
               date_trunc('quarter', event_date)::DATE, date_trunc('year', event_date)::DATE
           ]) AS period_start
    FROM history_by_level
)
SELECT date_type, period_start, country, province, city, count(*) FILTER (en = 'e_l') AS nu, count(DISTINCT uid) AS uv,
       count(*) FILTER (en = 'e_pv') AS pv, count(DISTINCT sid) AS sn, count(sid) FILTER (session_size = 1) AS bounces
FROM (
    SELECT *, count(*) OVER (PARTITION BY date_type, period_start, country, province, city, sid) AS session_size
    FROM periods
)
GROUP BY ALL
