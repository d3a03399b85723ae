-- Deaths per 1,000 person-years by substance and year, up to 2023-12-31.
-- uses: staged_diagnoses, death_dates
WITH followed AS (
    SELECT pat_id, substance_type, death_date, min(dx_date) AS first_day,
        least(death_date, DATE '2023-12-31') AS last_day
    FROM staged_diagnoses LEFT JOIN death_dates USING (pat_id)
    WHERE pat_id IS NOT NULL
    GROUP BY pat_id, substance_type, death_date
    HAVING first_day <= last_day
)
SELECT substance_type, year, count(*) AS patient_count,
    sum(
        least(last_day, make_date(year, 12, 31)) - greatest(first_day, make_date(year, 1, 1)) + 1
    )::BIGINT AS person_days,
    count(*) FILTER (year(death_date) = year) AS death_count,
    death_count * 365250 / person_days AS deaths_per_1000_years
FROM (SELECT *, unnest(generate_series(year(first_day), year(last_day))) AS year FROM followed)
GROUP BY substance_type, year
