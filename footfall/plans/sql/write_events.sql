SELECT access_time, uid, en, ip, sid, b_n, os_n, kw, gid, country, province, city, url, referrer, tt, b_usa, b_rst,
       lang, ct, epoch_ms(access_time)::DATE AS event_date
FROM event_log
