-- uses: location_flow
SELECT event_date, country, province, city, sn, bounces FROM location_flow
