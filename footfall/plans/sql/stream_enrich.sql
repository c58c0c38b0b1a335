-- uses: located_log_events
SELECT line_id, access_time, event_date, uid, sid, en, country, province, city FROM located_log_events
