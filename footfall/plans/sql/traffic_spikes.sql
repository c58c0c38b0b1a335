-- uses: history, history_days
WITH grid AS (
    SELECT province, unnest((SELECT list(event_date) FROM history_days)) AS event_date
    FROM (SELECT DISTINCT province FROM history)
),
daily AS (
    SELECT province, event_date, count(DISTINCT uid) AS uv
    FROM grid LEFT JOIN history USING (province, event_date) GROUP BY ALL
)
SELECT *, quantile_disc(uv, 0.5) OVER week_before AS baseline_uv,
       uv >= 2 * baseline_uv AND uv >= baseline_uv + 5 AS is_spike
FROM daily
WINDOW week_before AS (PARTITION BY province ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER week_before = 7
