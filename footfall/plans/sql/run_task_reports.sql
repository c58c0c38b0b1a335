-- uses: session_aggr_stat, daily_new_users, province_uv, daily_browser_uv, top5_categories, area_top3_products
WITH figures AS (
    SELECT task_id, 'session_aggr_stat' AS report, session_count AS figure FROM session_aggr_stat
    UNION ALL SELECT task_id, 'daily_new_users', new_users FROM valid_tasks LEFT JOIN daily_new_users USING (task_id)
    UNION ALL SELECT task_id, 'province_uv', uv FROM valid_tasks LEFT JOIN province_uv USING (task_id)
    UNION ALL SELECT task_id, 'daily_browser_uv', uv FROM valid_tasks LEFT JOIN daily_browser_uv USING (task_id)
    UNION ALL SELECT task_id, 'top5_categories', click_count FROM valid_tasks LEFT JOIN top5_categories USING (task_id)
    UNION ALL
    SELECT task_id, 'area_top3_products', cart_count FROM valid_tasks LEFT JOIN area_top3_products USING (task_id)
)
SELECT task_id, report, count(figure) AS row_count, coalesce(sum(figure), 0)::BIGINT AS control_total
FROM figures GROUP BY ALL
