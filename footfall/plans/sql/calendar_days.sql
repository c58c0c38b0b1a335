-- uses: history
WITH days AS (
    SELECT calendar, calendar - dayofweek(calendar)::INTEGER AS sunday, make_date(year(sunday + 6), 1, 1) AS new_year
    FROM (SELECT event_date AS calendar FROM history UNION SELECT log_day FROM access_log)
)
SELECT year(calendar)::INTEGER AS cal_year, quarter(calendar)::INTEGER AS season, month(calendar)::INTEGER AS cal_month,
       ((sunday - (new_year - dayofweek(new_year)::INTEGER)) // 7 + 1)::INTEGER AS cal_week,
       day(calendar)::INTEGER AS cal_day, calendar, 'day' AS date_type
FROM days
