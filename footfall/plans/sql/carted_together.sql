-- uses: history
WITH baskets AS (
    SELECT sid, gid, count(*) OVER (PARTITION BY gid) AS holders
    FROM history WHERE en = 'e_ad' AND names_product AND sid IS NOT NULL GROUP BY sid, gid
)
SELECT a.gid AS gid_a, b.gid AS gid_b, count(*) AS pair_baskets, a.holders AS baskets_a, b.holders AS baskets_b,
       count(*) * (SELECT count(DISTINCT sid) FROM baskets) / (a.holders * b.holders) AS lift
FROM baskets a JOIN baskets b ON a.sid = b.sid AND a.gid < b.gid
GROUP BY a.gid, b.gid, a.holders, b.holders HAVING count(*) >= 2
