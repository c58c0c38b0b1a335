-- uses: log_events, expand_request_params
WITH members AS (
    SELECT uid, access_time, param_value AS arm FROM log_events JOIN expand_request_params USING (line_id)
    WHERE param_name = 'trial'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY access_time, param_value) = 1
), arms AS (
    SELECT arm, count(DISTINCT m.uid) AS visitors, count(DISTINCT o.uid) AS converted, converted / visitors AS rate
    FROM members m LEFT JOIN log_events o ON o.uid = m.uid AND o.en = 'e_ord' AND o.access_time >= m.access_time
    GROUP BY arm
), compared AS (
    SELECT a.*, a.rate - c.rate AS gain, (a.converted + c.converted) / (a.visitors + c.visitors) AS p,
           1 / a.visitors + 1 / c.visitors AS scale
    FROM arms a LEFT JOIN arms c ON c.arm = (SELECT min(arm) FROM arms) AND c.arm <> a.arm
)
SELECT arm, visitors, converted, rate, gain / nullif(sqrt(p * (1 - p) * scale), 0) AS z_score FROM compared
