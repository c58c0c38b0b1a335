-- uses: area_top3_products, valid_tasks
SELECT * FROM prior_area_products ANTI JOIN valid_tasks USING (task_id)
UNION ALL SELECT * FROM area_top3_products
