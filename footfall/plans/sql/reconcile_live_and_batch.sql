-- uses: log_events, dedupe_events, address_places
WITH sides AS (
    SELECT true AS live, access_time, en, ip, sid FROM log_events
    UNION ALL SELECT false, access_time, en, ip, sid FROM dedupe_events
),
figures AS (
    SELECT epoch_ms(access_time)::DATE AS event_date, country,
           count(*) FILTER (live AND en = 'e_l') AS live_nu, count(*) FILTER (NOT live AND en = 'e_l') AS batch_nu,
           count(*) FILTER (live AND en = 'e_pv') AS live_pv, count(*) FILTER (NOT live AND en = 'e_pv') AS batch_pv,
           count(DISTINCT sid) FILTER (live) AS live_sn, count(DISTINCT sid) FILTER (NOT live) AS batch_sn
    FROM sides JOIN address_places USING (ip) GROUP BY ALL
)
SELECT *, live_nu = batch_nu AND live_pv = batch_pv AND live_sn = batch_sn AS agrees FROM figures
