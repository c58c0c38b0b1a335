-- uses: history
SELECT uid, access_time, event_date, sid, country, province, city,
       bool_or(en = 'e_l') OVER (PARTITION BY uid) AS has_launch
FROM history QUALIFY row_number() OVER (PARTITION BY uid ORDER BY access_time, en) = 1
