WITH instants AS (SELECT DISTINCT uid, access_time FROM event_log),
starts AS (
    SELECT uid, access_time AS session_start_ms FROM instants
    QUALIFY coalesce(access_time - lag(access_time) OVER (PARTITION BY uid ORDER BY access_time) > 120000, true)
)
SELECT e.uid, access_time, en, session_no, session_start_ms
FROM event_log e
ASOF JOIN (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY session_start_ms) AS session_no FROM starts) s
    ON e.uid = s.uid AND access_time >= session_start_ms
