-- uses: dedupe_events, address_places
SELECT access_time, uid, en, epoch_ms(access_time)::DATE AS event_date, ip, sid, b_n, os_n, kw, gid,
       country, province, city
FROM (
    SELECT * FROM dedupe_events JOIN address_places USING (ip)
    UNION ALL BY NAME
    SELECT * FROM event_log ANTI JOIN dedupe_events USING (access_time, uid, en)
)
