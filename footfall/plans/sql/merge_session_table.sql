-- uses: dedupe_events
WITH merged AS (
    SELECT sid, access_time, en, false AS is_new FROM event_log
    UNION ALL SELECT sid, access_time, en, true FROM dedupe_events ANTI JOIN event_log USING (access_time, uid, en)
)
SELECT sid, min(access_time) AS start_ms, max(access_time) AS end_ms, count(*) AS event_count,
       count(*) FILTER (en = 'e_pv') AS page_views,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM merged WHERE sid IS NOT NULL GROUP BY sid
