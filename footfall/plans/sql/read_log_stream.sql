SELECT coalesce(line, '') AS line FROM access_log
