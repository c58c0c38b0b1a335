-- uses: task_history, valid_tasks
SELECT task_id, sid, seconds, depth
FROM valid_tasks LEFT JOIN (
    SELECT task_id, sid, (max(access_time) - min(access_time)) // 1000 AS seconds,
           count(*) FILTER (en = 'e_pv') AS depth
    FROM task_history WHERE sid IS NOT NULL GROUP BY task_id, sid
) USING (task_id)
