-- uses: session_summary
SELECT duration_range, count(sid) AS session_count
FROM (
    VALUES ('1s_3s', 0, 3), ('4s_6s', 4, 6), ('7s_9s', 7, 9), ('10s_30s', 10, 30), ('30s_60s', 31, 60),
           ('1m_3m', 61, 180), ('3m_10m', 181, 600), ('10m_30m', 601, 1800), ('30m', 1801, 1e18)
) ranges(duration_range, low, high)
LEFT JOIN session_summary ON duration_s BETWEEN low AND high
GROUP BY duration_range
