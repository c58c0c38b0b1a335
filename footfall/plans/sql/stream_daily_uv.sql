-- uses: log_events
SELECT event_date, count(DISTINCT uid) AS uv_count FROM log_events GROUP BY event_date
