WITH bounds AS (
    SELECT task_id, try(json_extract_string(task_param, '$.startDate')) AS start_text,
           try(json_extract_string(task_param, '$.endDate')) AS end_text,
           TRY_CAST(start_text AS TIMESTAMP) AS start_time, TRY_CAST(end_text AS TIMESTAMP) AS end_time
    FROM report_tasks
)
SELECT task_id, epoch_ms(start_time) AS start_ms, epoch_ms(end_time) AS end_ms FROM bounds
WHERE strftime(start_time, '%Y-%m-%d %H:%M:%S') = start_text AND strftime(end_time, '%Y-%m-%d %H:%M:%S') = end_text
