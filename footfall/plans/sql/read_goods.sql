SELECT goods_id, goods_id::VARCHAR AS gid, cat_id AS category_id
FROM goods_catalog WHERE goods_id > 0 AND goods_id < 2147483647
