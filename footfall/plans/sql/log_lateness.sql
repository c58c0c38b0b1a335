-- uses: split_lines
WITH feeds AS (
    SELECT log_day, feed, count(*) AS line_count,
           count(*) FILTER (epoch_ms(access_time)::DATE < log_day) AS earlier_day_lines,
           min(epoch_ms(access_time)::DATE) AS oldest_event_date,
           list_sort(list(received_ms - access_time)) AS delays
    FROM split_lines WHERE reject_reason IS NULL GROUP BY log_day, feed
)
SELECT * EXCLUDE (delays), delays[(line_count + 1) // 2] AS median_delay_ms,
       delays[(99 * line_count + 99) // 100] AS p99_delay_ms, delays[line_count] AS max_delay_ms
FROM feeds
