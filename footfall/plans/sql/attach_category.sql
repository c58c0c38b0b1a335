-- uses: categories
SELECT access_time, uid, en, sid, gid, category_id FROM event_log JOIN categories USING (gid)
