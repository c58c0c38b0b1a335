-- uses: task_history
SELECT task_id, province, gid AS product_id, count(*) AS cart_count,
       coalesce(string_agg(DISTINCT city, ',' ORDER BY city) FILTER (city <> ''), '') AS city_infos
FROM task_history WHERE en = 'e_ad' AND names_product
GROUP BY task_id, province, gid
QUALIFY row_number() OVER (PARTITION BY task_id, province ORDER BY cart_count DESC, gid) <= 3
