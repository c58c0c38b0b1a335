-- uses: task_history
SELECT task_id, uid, sid, en, access_time, b_n, os_n, kw, gid, country, province, city FROM task_history
