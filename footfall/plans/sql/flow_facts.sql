-- uses: location_flow, upsert_location_dimension
WITH dates AS (
    SELECT calendar AS event_date, min(date_id) AS date_id FROM dimension_date GROUP BY calendar
    UNION ALL
    SELECT event_date, (SELECT coalesce(max(date_id), 0) FROM dimension_date) + row_number() OVER (ORDER BY event_date)
    FROM (SELECT event_date FROM location_flow EXCEPT SELECT calendar FROM dimension_date)
),
places AS (SELECT country, province, city, min(location_id) AS location_id FROM upsert_location_dimension GROUP BY ALL)
SELECT date_id, location_id, nu, uv, pv, sn, bounces, event_date AS created
FROM location_flow JOIN dates USING (event_date) JOIN places USING (country, province, city)
