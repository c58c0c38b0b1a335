-- uses: history
SELECT event_date, count(DISTINCT uid) AS uv_count FROM history GROUP BY event_date
