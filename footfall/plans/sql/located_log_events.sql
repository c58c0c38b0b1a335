-- uses: log_events, address_places
SELECT * FROM log_events JOIN address_places USING (ip)
