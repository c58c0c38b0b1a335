-- uses: calendar_days
SELECT * FROM dimension_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dimension_date) + row_number() OVER (ORDER BY calendar), *
FROM calendar_days ANTI JOIN dimension_date USING (calendar)
