-- uses: history, history_days
SELECT event_date, count(DISTINCT uid) FILTER (active_date = event_date) AS uv_1d,
       count(DISTINCT uid) FILTER (active_date > event_date - 7) AS uv_7d, count(DISTINCT uid) AS uv_30d
FROM history_days
LEFT JOIN (SELECT DISTINCT uid, event_date AS active_date FROM history)
    ON active_date BETWEEN event_date - 29 AND event_date
GROUP BY event_date
