-- The share of each monthly intake that attends in each later month up to June 2024.
-- uses: current_encounters
WITH attendances AS (
    SELECT pat_id, date_trunc('month', appt_time)::DATE AS month,
        min(month) OVER (PARTITION BY pat_id) AS cohort_month
    FROM current_encounters
    WHERE pat_id IS NOT NULL AND department_name = 'START' AND appt_status_nm = 'Completed'
        AND appt_time < DATE '2024-07-01'
)
SELECT cohort_month, months_since, count(DISTINCT pat_id) AS cohort_size,
    count(DISTINCT pat_id) FILTER (month = cohort_month + to_months(months_since)) AS active_count,
    active_count / cohort_size AS retention
FROM (SELECT *, unnest(range(13))::INTEGER AS months_since FROM attendances)
WHERE cohort_month + to_months(months_since) <= DATE '2024-06-01'
GROUP BY cohort_month, months_since
