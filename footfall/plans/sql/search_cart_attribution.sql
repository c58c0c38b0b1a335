-- uses: history
WITH searches AS (
    SELECT sid, uid, access_time, keyword,
           lead(access_time) OVER (PARTITION BY sid ORDER BY access_time, uid) AS next_search_ms
    FROM history WHERE en = 'e_s' AND keyword IS NOT NULL AND sid IS NOT NULL
),
credited AS (
    SELECT keyword, (
        SELECT count(*) FROM history c
        WHERE c.sid = s.sid AND c.en = 'e_ad' AND c.names_product AND c.access_time >= s.access_time
          AND c.access_time < coalesce(s.next_search_ms, 9223372036854775807)
    ) AS carts
    FROM searches s
)
SELECT keyword, count(*) AS searches, sum(carts)::BIGINT AS carts, count(*) FILTER (carts > 0) AS converting_searches
FROM credited GROUP BY keyword
