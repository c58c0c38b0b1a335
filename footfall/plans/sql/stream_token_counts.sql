SELECT batch_ms, token, count(*) AS token_count
FROM (
    SELECT received_ms // 2000 * 2000 AS batch_ms, unnest(string_split(rtrim(line, ' '), ' ')) AS token
    FROM text_feed WHERE line = '' OR rtrim(line, ' ') <> ''
)
GROUP BY batch_ms, token
