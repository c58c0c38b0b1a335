-- uses: history
WITH carts AS (
    SELECT uid, gid, max(access_time) AS last_cart_ms, count(*) AS cart_count
    FROM history WHERE en = 'e_ad' AND names_product GROUP BY uid, gid
)
SELECT * FROM carts c
WHERE last_cart_ms <= (SELECT max(access_time) FROM event_log) - 86400000
  AND NOT EXISTS (
      SELECT 1 FROM event_log e
      WHERE e.uid = c.uid AND e.gid = c.gid AND e.en IN ('e_ord', 'e_pay') AND e.access_time >= c.last_cart_ms
  )
