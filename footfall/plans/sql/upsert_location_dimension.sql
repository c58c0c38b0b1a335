-- uses: history_by_level
SELECT * FROM dimension_location
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM dimension_location)
       + row_number() OVER (ORDER BY country, province, city), *
FROM (
    SELECT country, province, city FROM history_by_level EXCEPT SELECT country, province, city FROM dimension_location
)
