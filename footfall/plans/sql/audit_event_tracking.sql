-- uses: history, categories
WITH seen AS (
    SELECT *, min(access_time) OVER (PARTITION BY uid) AS first_ms,
           gid IS NOT NULL AND bool_or(en = 'e_ad') OVER so_far AS carted,
           gid IS NOT NULL AND bool_or(en = 'e_ord') OVER so_far AS ordered
    FROM history
    WINDOW so_far AS (PARTITION BY uid, gid ORDER BY access_time)
), checks(event_date, uid, check_name, passes) AS (
    SELECT event_date, uid, 'no_session', sid IS NOT NULL FROM seen
    UNION ALL
    SELECT event_date, uid, 'bad_clock',
           CASE WHEN regexp_full_match(ct, '[0-9]{1,18}') THEN abs(ct::BIGINT - access_time) <= 300000 END
    FROM seen
    UNION ALL
    SELECT event_date, uid, 'unknown_goods', gid IN (SELECT gid FROM categories)
    FROM seen WHERE en IN ('e_ad', 'e_ord', 'e_pay')
    UNION ALL SELECT event_date, uid, 'late_launch', access_time = first_ms FROM seen WHERE en = 'e_l'
    UNION ALL SELECT event_date, uid, 'order_without_cart', carted FROM seen WHERE en = 'e_ord'
    UNION ALL SELECT event_date, uid, 'payment_without_order', ordered FROM seen WHERE en = 'e_pay'
)
SELECT event_date, check_name, count(*) AS checked, count(*) FILTER (passes IS NOT TRUE) AS failed,
       count(DISTINCT uid) FILTER (passes IS NOT TRUE) AS failed_visitors
FROM checks GROUP BY ALL
