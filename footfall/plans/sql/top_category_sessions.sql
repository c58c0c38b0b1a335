-- uses: attach_category, category_funnel
WITH leaders AS (
    SELECT category_id FROM category_funnel
    ORDER BY click_count DESC, cart_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 5
)
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, sid))::INTEGER AS rank_no,
       sid, count(*) AS click_count
FROM attach_category SEMI JOIN leaders USING (category_id)
WHERE en = 'e_pv' AND sid IS NOT NULL
GROUP BY category_id, sid QUALIFY rank_no <= 10
