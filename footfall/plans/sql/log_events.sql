-- uses: checked_lines
SELECT line_id, ip, access_time, coalesce(p['uid'], p['uuid']) AS uid, p['en'] AS en, p['sid'] AS sid,
       p['b_n'] AS b_n, p['os_n'] AS os_n,
       CASE WHEN p['en'] = 'e_s' THEN coalesce(p['kw'], p['gid']) ELSE p['kw'] END AS kw,
       CASE WHEN p['en'] <> 'e_s' OR p['kw'] IS NOT NULL THEN p['gid'] END AS gid,
       p['url'] AS url, p['ref'] AS referrer, received_ms, epoch_ms(access_time)::DATE AS event_date
FROM checked_lines WHERE reject_reason IS NULL
