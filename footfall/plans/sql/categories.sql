-- uses: read_goods
SELECT gid, category_id FROM read_goods WHERE category_id IS NOT NULL
