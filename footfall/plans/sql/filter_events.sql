-- uses: history
SELECT uid, sid, en, access_time, b_n, os_n, kw, gid, country, province, city FROM history
WHERE en IN ('e_pv', 'e_s', 'e_ad', 'e_ord', 'e_pay') AND (names_product OR keyword IS NOT NULL)
