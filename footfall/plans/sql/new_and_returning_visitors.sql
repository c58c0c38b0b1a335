-- uses: history
SELECT event_date, count(*) AS uv, count(*) FILTER (days_away IS NULL) AS new_visitors,
       count(*) FILTER (days_away <= 7) AS retained_visitors, count(*) FILTER (days_away > 7) AS revived_visitors
FROM (
    SELECT event_date, event_date - lag(event_date) OVER (PARTITION BY uid ORDER BY event_date) AS days_away
    FROM (SELECT DISTINCT uid, event_date FROM history)
)
GROUP BY event_date
