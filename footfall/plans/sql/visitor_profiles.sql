-- uses: history, attach_category
WITH favourites AS (
    SELECT uid, category_id FROM attach_category GROUP BY uid, category_id
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, category_id) = 1
)
SELECT uid, min(access_time) AS first_ms, max(access_time) AS last_ms, count(DISTINCT event_date) AS active_days,
       count(DISTINCT sid) AS sessions, count(*) FILTER (en = 'e_pv') AS page_views,
       count(*) FILTER (en = 'e_ad') AS carts, count(*) FILTER (en = 'e_pay') AS payments,
       last(province ORDER BY access_time, en) AS last_province, min(category_id) AS top_category_id
FROM history LEFT JOIN favourites USING (uid) GROUP BY uid
