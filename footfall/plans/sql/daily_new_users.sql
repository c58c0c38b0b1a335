-- uses: task_history
SELECT task_id, event_date, count(*) AS new_users FROM task_history WHERE en = 'e_l' GROUP BY ALL
