-- uses: ingest_day_logs, valid_tasks
SELECT task_id, province, gid AS product_id, count(*) AS cart_count,
       coalesce(string_agg(DISTINCT city, ',' ORDER BY city) FILTER (city <> ''), '') AS city_infos
FROM ingest_day_logs JOIN valid_tasks ON access_time >= start_ms AND access_time < end_ms
WHERE en = 'e_ad'
  AND regexp_matches(gid, '[^\t-\r\x1c- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]')
GROUP BY task_id, province, gid
QUALIFY row_number() OVER (PARTITION BY task_id, province ORDER BY cart_count DESC, gid) <= 3
