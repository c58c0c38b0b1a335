-- uses: history
WITH views AS (
    SELECT sid, gid, count(*) OVER (PARTITION BY gid) AS sessions
    FROM history WHERE en = 'e_pv' AND names_product AND sid IS NOT NULL GROUP BY sid, gid QUALIFY sessions >= 3
)
SELECT a.gid AS gid_a, b.gid AS gid_b, count(*) / (a.sessions + b.sessions - count(*)) AS similarity
FROM views a JOIN views b ON a.sid = b.sid AND a.gid < b.gid
GROUP BY a.gid, b.gid, a.sessions, b.sessions HAVING 10 * count(*) >= 3 * (a.sessions + b.sessions - count(*))
