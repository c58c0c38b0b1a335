SELECT log_day, coalesce(line, '') AS line FROM access_log
