WITH fields AS (SELECT *, string_split(rtrim(line, '|'), '|') AS f FROM access_log),
checked AS (
    SELECT *, regexp_replace(f[1], '^[\x00- ]+|[\x00- ]+$', '', 'g') AS address,
           CASE
               WHEN NOT regexp_matches(
                   coalesce(line, ''),
                   '[^\t-\r\x1c- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]'
               ) THEN 'blank'
               WHEN len(f) <> 4 THEN 'field_count'
               WHEN NOT regexp_full_match(f[2], '[0-9]{1,10}(\.[0-9]+)?') THEN 'bad_time'
               WHEN NOT regexp_full_match(address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
                   OR list_max(TRY_CAST(string_split(address, '.') AS INTEGER[])) > 255 THEN 'bad_ip'
           END AS reject_reason
    FROM fields
)
SELECT line_id, feed, received_ms, log_day, reject_reason,
       CASE WHEN reject_reason IS NULL THEN address END AS ip,
       CASE WHEN reject_reason IS NULL
           THEN split_part(f[2], '.', 1)::BIGINT * 1000 + left(split_part(f[2], '.', 2) || '000', 3)::BIGINT
       END AS access_time,
       CASE WHEN reject_reason IS NULL THEN regexp_replace(f[4], '^[\x00- ]+|[\x00- ]+$', '', 'g') END AS request
FROM checked
