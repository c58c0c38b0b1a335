-- uses: history, valid_tasks
SELECT task_id, history.* FROM history JOIN valid_tasks ON access_time >= start_ms AND access_time < end_ms
