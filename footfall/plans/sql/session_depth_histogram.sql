-- uses: session_summary
SELECT depth_range, count(sid) AS session_count
FROM (
    VALUES ('1_3', 1, 3), ('4_6', 4, 6), ('7_9', 7, 9), ('10_30', 10, 30), ('30_60', 31, 60), ('60', 61, 1e18)
) ranges(depth_range, low, high)
LEFT JOIN session_summary ON page_views BETWEEN low AND high
GROUP BY depth_range
