-- Kaplan-Meier curves from the first opioid diagnosis, censored on 2023-12-31.
-- uses: staged_diagnoses, death_dates
WITH followed AS (
    SELECT min(dx_date) FILTER (substance_type = 'opioid') AS first_day,
        min(dx_date) FILTER (substance_type NOT IN ('opioid', 'nicotine')) AS other_day,
        if(other_day <= first_day, 'polysubstance', 'opioid_only') AS cohort,
        least(death_date, DATE '2023-12-31') - first_day AS duration_days,
        death_date <= DATE '2023-12-31' AS died
    FROM staged_diagnoses LEFT JOIN death_dates USING (pat_id)
    WHERE pat_id IS NOT NULL
    GROUP BY pat_id, death_date
),
steps AS (
    SELECT cohort, duration_days,
        (SELECT count(*) FROM followed WHERE cohort = f.cohort AND duration_days >= f.duration_days)
            AS at_risk,
        count(*) AS death_count
    FROM followed AS f
    WHERE died AND duration_days >= 0
    GROUP BY cohort, duration_days
)
SELECT *,
    product(1 - death_count / at_risk) OVER (PARTITION BY cohort ORDER BY duration_days) AS survival
FROM steps
