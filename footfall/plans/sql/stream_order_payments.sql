-- uses: log_events
SELECT o.uid, o.gid, o.access_time AS order_ms, min(p.access_time) AS paid_ms
FROM log_events o
LEFT JOIN (SELECT * FROM log_events WHERE en = 'e_pay') p
    ON p.uid = o.uid AND p.gid = o.gid AND p.access_time BETWEEN o.access_time AND o.access_time + 1800000
WHERE o.en = 'e_ord'
  AND regexp_matches(o.gid, '[^\t-\r\x1c- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]')
GROUP BY ALL
