WITH fields AS (SELECT string_split(line, '|') AS f FROM ip_rule_lines),
rules AS (
    SELECT DISTINCT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
           f[6] AS country, f[7] AS province, f[8] AS city
    FROM fields
    WHERE len(f) >= 8 AND regexp_full_match(f[3], '[0-9]{1,10}') AND regexp_full_match(f[4], '[0-9]{1,10}')
)
SELECT * FROM rules
WHERE start_ip <= end_ip AND end_ip <= 4294967295
WINDOW in_order AS (ORDER BY start_ip, end_ip, country, province, city)
QUALIFY coalesce(max(end_ip) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < start_ip, true)
    AND coalesce(lead(start_ip) OVER in_order > end_ip, true)
