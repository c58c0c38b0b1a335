WITH spans AS (
    SELECT min(access_time) AS start_ms, max(access_time) AS end_ms FROM event_log WHERE sid IS NOT NULL GROUP BY sid
),
steps AS (
    SELECT start_ms AS at_ms, 1 AS step FROM spans
    UNION ALL SELECT end_ms + 1, -1 FROM spans
    UNION ALL
    SELECT unnest(generate_series(min(start_ms) // 86400000, max(end_ms) // 86400000)) * 86400000, 0 FROM spans
),
levels AS (SELECT at_ms, (sum(sum(step)) OVER (ORDER BY at_ms))::BIGINT AS open_sessions FROM steps GROUP BY at_ms)
SELECT epoch_ms(at_ms)::DATE AS event_date, open_sessions AS peak_sessions, at_ms AS peak_ms
FROM levels WHERE open_sessions > 0
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY open_sessions DESC, at_ms) = 1
