-- uses: attach_category
SELECT DISTINCT category_id FROM attach_category
