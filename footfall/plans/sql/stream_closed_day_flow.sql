-- uses: located_log_events
WITH timed AS (SELECT *, received_ms < epoch_ms(event_date) + 26 * 3600000 AS on_time FROM located_log_events)
SELECT event_date, country, count(*) FILTER (on_time AND en = 'e_l') AS nu, count(DISTINCT uid) FILTER (on_time) AS uv,
       count(*) FILTER (on_time AND en = 'e_pv') AS pv, count(DISTINCT sid) FILTER (on_time) AS sn,
       count(sid) FILTER (on_time AND session_size = 1) AS bounces, count(*) FILTER (NOT on_time) AS late_events
FROM (SELECT *, count(*) OVER (PARTITION BY event_date, country, on_time, sid) AS session_size FROM timed)
GROUP BY event_date, country
