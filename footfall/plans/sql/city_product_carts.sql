-- uses: history
SELECT province, city, gid, count(*) AS cart_count FROM history WHERE en = 'e_ad' AND names_product GROUP BY ALL
