-- uses: task_history
SELECT task_id, province, count(DISTINCT uid) AS uv FROM task_history GROUP BY ALL
