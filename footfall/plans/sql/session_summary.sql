-- uses: history
SELECT sid, first(country ORDER BY access_time, country, province, city) AS country,
       first(province ORDER BY access_time, country, province, city) AS province,
       first(city ORDER BY access_time, country, province, city) AS city,
       (max(access_time) - min(access_time)) // 1000 AS duration_s, count(*) FILTER (en = 'e_pv') AS page_views,
       string_agg(kw, ',' ORDER BY access_time, kw) FILTER (en = 'e_s' AND keyword IS NOT NULL) AS keywords,
       string_agg(gid, ',' ORDER BY access_time, gid) FILTER (en = 'e_ad' AND names_product) AS goods_ids
FROM history WHERE sid IS NOT NULL GROUP BY sid
