-- uses: stream_location_flow
WITH counters AS (
    SELECT * FROM stream_location_flow
    LEFT JOIN (SELECT calendar AS event_date, min(date_id) AS date_id FROM dimension_date GROUP BY ALL)
        USING (event_date)
    LEFT JOIN (SELECT country, province, city, min(location_id) AS location_id FROM dimension_location GROUP BY ALL)
        USING (country, province, city)
)
SELECT event_date AS calendar, country, province, city, c.nu, c.uv, c.pv, c.sn, c.bounces,
       coalesce(created, event_date) AS created
FROM counters c LEFT JOIN prior_location_flow USING (date_id, location_id)
UNION ALL
SELECT calendar, country, province, city, nu, uv, pv, sn, bounces, created
FROM (SELECT * FROM prior_location_flow ANTI JOIN counters USING (date_id, location_id))
JOIN dimension_date USING (date_id) JOIN dimension_location USING (location_id)
