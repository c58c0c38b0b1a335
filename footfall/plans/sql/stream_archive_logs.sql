SELECT log_day, feed, count(*) AS row_count, count(DISTINCT line_id) AS distinct_lines, max(line_id) AS last_line_id,
       coalesce(sum(strlen(line)), 0)::BIGINT AS line_bytes
FROM access_log GROUP BY log_day, feed
