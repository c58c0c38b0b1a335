-- uses: attach_category
SELECT category_id, count(*) FILTER (en = 'e_pv') AS click_count, count(*) FILTER (en = 'e_ad') AS cart_count,
       count(*) FILTER (en = 'e_ord') AS order_count, count(*) FILTER (en = 'e_pay') AS pay_count
FROM attach_category GROUP BY category_id
