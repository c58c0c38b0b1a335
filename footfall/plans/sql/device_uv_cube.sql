SELECT concat_ws(
           ',', if(grouping(b_n) = 0, 'b_n', NULL), if(grouping(os_n) = 0, 'os_n', NULL),
           if(grouping(b_rst) = 0, 'b_rst', NULL)
       ) AS dims,
       b_n, os_n, b_rst, count(DISTINCT uid) AS uv, count(*) FILTER (en = 'e_pv') AS pv
FROM event_log GROUP BY CUBE (b_n, os_n, b_rst) HAVING count(*) > 0
