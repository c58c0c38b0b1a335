-- uses: log_events, categories
WITH clicks AS (
    SELECT category_id, (access_time // 900000 - unnest([0, 1, 2, 3])) * 900000 AS window_start_ms
    FROM log_events JOIN categories USING (gid) WHERE en = 'e_pv'
)
SELECT window_start_ms,
       (row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, category_id))::INTEGER AS rank_no,
       category_id, count(*) AS click_count
FROM clicks GROUP BY window_start_ms, category_id QUALIFY rank_no <= 3
