-- uses: history
SELECT province, (row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, keyword))::INTEGER AS rank_no,
       keyword, count(*) AS searches, count(DISTINCT uid) AS visitors
FROM history WHERE en = 'e_s' AND keyword IS NOT NULL
GROUP BY province, keyword QUALIFY rank_no <= 10
