-- uses: task_history, categories
SELECT task_id, category_id, count(*) FILTER (en = 'e_pv') AS click_count, count(*) FILTER (en = 'e_ad') AS cart_count,
       count(*) FILTER (en = 'e_ord') AS order_count, count(*) FILTER (en = 'e_pay') AS pay_count
FROM task_history JOIN categories USING (gid)
GROUP BY task_id, category_id
QUALIFY row_number() OVER (
    PARTITION BY task_id ORDER BY click_count DESC, cart_count DESC, order_count DESC, pay_count DESC, category_id
) <= 5
