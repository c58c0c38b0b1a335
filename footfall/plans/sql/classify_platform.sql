SELECT uid, access_time, en,
       CASE
           WHEN b_usa ILIKE '%ios%' THEN 'ios'
           WHEN b_usa ILIKE '%android%' THEN 'android'
           WHEN b_usa ILIKE '%windows%' OR b_usa ILIKE '%linux%' THEN 'pc'
           ELSE 'other'
       END AS platform
FROM event_log
