-- uses: city_product_carts
SELECT province, gid, sum(cart_count)::BIGINT AS cart_count,
       coalesce(string_agg(nullif(city, ''), ',' ORDER BY city), '') AS city_infos
FROM city_product_carts GROUP BY province, gid
