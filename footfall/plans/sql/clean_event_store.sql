-- uses: history, crawler_addresses
SELECT access_time, uid, en, event_date,
       CASE
           WHEN ip IN (SELECT ip FROM crawler_addresses) THEN 'crawler_address'
           WHEN regexp_matches(translate(b_usa, 'BOTSPIDERCAWL', 'botspidercawl'), 'bot|spider|crawl')
               THEN 'robot_agent'
           WHEN access_time - lag(access_time) OVER same_beacon <= 1000 THEN 'fired_twice'
       END AS reject_reason
FROM history
WINDOW same_beacon AS (PARTITION BY uid, en, sid, gid, kw, url ORDER BY access_time)
