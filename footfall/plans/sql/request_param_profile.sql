-- uses: expand_request_params
SELECT param_name, count(*) AS line_count, count(DISTINCT param_value) AS distinct_values,
       max(length(param_value)) AS max_length, min(log_day) AS first_day, max(log_day) AS last_day
FROM expand_request_params JOIN (SELECT DISTINCT line_id, log_day FROM access_log) USING (line_id)
GROUP BY param_name
