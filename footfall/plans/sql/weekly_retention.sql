-- uses: history
WITH weeks AS (SELECT DISTINCT uid, event_date - dayofweek(event_date)::INTEGER AS sunday FROM history),
cohorts AS (
    SELECT uid, min(sunday) AS cohort_week, count(*) OVER (PARTITION BY min(sunday)) AS cohort_size
    FROM weeks GROUP BY uid
)
SELECT cohort_week, ((sunday - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active_visitors, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (uid) GROUP BY cohort_week, sunday, cohort_size
