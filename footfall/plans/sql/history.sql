SELECT *, epoch_ms(access_time)::DATE AS event_date,
       regexp_matches(
           gid, '[^\t-\r\x1c- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]'
       ) AS names_product,
       nullif(trim(regexp_replace(
           lower(kw), '[\t-\r\x1c- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]+',
           ' ', 'g'
       ), ' '), '') AS keyword,
       CASE WHEN en = 'e_pv' THEN regexp_extract(url, '^[^?#]*') END AS page
FROM event_log
