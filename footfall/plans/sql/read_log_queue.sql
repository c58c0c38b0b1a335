SELECT * FROM access_log
