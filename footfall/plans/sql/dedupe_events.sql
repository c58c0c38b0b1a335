-- uses: log_events
SELECT access_time, uid, en, ip, sid, b_n, os_n, kw, gid, count(*) OVER (PARTITION BY access_time, uid, en) AS copies
FROM log_events
QUALIFY row_number() OVER (
    PARTITION BY access_time, uid, en
    ORDER BY ip, sid NULLS FIRST, b_n NULLS FIRST, os_n NULLS FIRST, kw NULLS FIRST, gid NULLS FIRST
) = 1
