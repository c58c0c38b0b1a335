-- uses: load_ip_rules, split_lines
WITH octets AS (
    SELECT ip, TRY_CAST(string_split(ip, '.') AS BIGINT[]) AS o
    FROM (SELECT ip FROM split_lines UNION SELECT ip FROM event_log)
),
numbers AS (
    SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(o) <= 255
                   THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_number
    FROM octets
)
SELECT ip, ip_number, coalesce(country, 'unknown') AS country, coalesce(province, 'unknown') AS province,
       coalesce(city, 'unknown') AS city
FROM numbers LEFT JOIN load_ip_rules ON ip_number BETWEEN start_ip AND end_ip
