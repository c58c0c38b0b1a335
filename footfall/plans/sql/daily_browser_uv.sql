-- uses: task_history
SELECT task_id, event_date, b_n, count(DISTINCT uid) AS uv FROM task_history GROUP BY ALL
