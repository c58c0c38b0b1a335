-- uses: task_sessions
WITH counts AS (
    SELECT task_id, count(sid) AS session_count,
           count(*) FILTER (seconds <= 3) AS time_1s_3s,
           count(*) FILTER (seconds BETWEEN 4 AND 6) AS time_4s_6s,
           count(*) FILTER (seconds BETWEEN 7 AND 9) AS time_7s_9s,
           count(*) FILTER (seconds BETWEEN 10 AND 30) AS time_10s_30s,
           count(*) FILTER (seconds BETWEEN 31 AND 60) AS time_30s_60s,
           count(*) FILTER (seconds BETWEEN 61 AND 180) AS time_1m_3m,
           count(*) FILTER (seconds BETWEEN 181 AND 600) AS time_3m_10m,
           count(*) FILTER (seconds BETWEEN 601 AND 1800) AS time_10m_30m,
           count(*) FILTER (seconds > 1800) AS time_30m,
           count(*) FILTER (depth BETWEEN 1 AND 3) AS step_1_3,
           count(*) FILTER (depth BETWEEN 4 AND 6) AS step_4_6,
           count(*) FILTER (depth BETWEEN 7 AND 9) AS step_7_9,
           count(*) FILTER (depth BETWEEN 10 AND 30) AS step_10_30,
           count(*) FILTER (depth BETWEEN 31 AND 60) AS step_30_60,
           count(*) FILTER (depth > 60) AS step_60
    FROM task_sessions GROUP BY task_id
)
SELECT task_id, session_count,
       ((200 * COLUMNS('^(time|step)_.*') + session_count) // (2 * nullif(session_count, 0))) / 100 AS '\0'
FROM counts
