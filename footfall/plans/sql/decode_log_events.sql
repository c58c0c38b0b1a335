-- uses: log_events
SELECT * EXCLUDE (received_ms, event_date) FROM log_events
