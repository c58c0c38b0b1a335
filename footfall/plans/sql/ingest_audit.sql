-- uses: checked_lines
SELECT log_day, count(*) AS input_count, count(reject_reason) AS rejected_count,
       count(*) - count(reject_reason) AS output_count,
       count(*) FILTER (reject_reason = 'blank') AS blank_lines,
       count(*) FILTER (reject_reason = 'field_count') AS bad_field_count,
       count(*) FILTER (reject_reason = 'bad_time') AS bad_time,
       count(*) FILTER (reject_reason = 'bad_ip') AS bad_ip,
       count(*) FILTER (reject_reason = 'bad_escape') AS bad_escape,
       count(*) FILTER (reject_reason = 'no_uid') AS no_uid,
       count(*) FILTER (reject_reason = 'no_en') AS no_en
FROM checked_lines GROUP BY log_day
