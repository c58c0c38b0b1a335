-- uses: task_sessions
SELECT task_id, count(sid) AS session_count,
       ((200 * sum(seconds) + count(sid)) // (2 * nullif(count(sid), 0))) / 100 AS avg_duration_s,
       ((200 * sum(depth) + count(sid)) // (2 * nullif(count(sid), 0))) / 100 AS avg_depth
FROM task_sessions GROUP BY task_id
