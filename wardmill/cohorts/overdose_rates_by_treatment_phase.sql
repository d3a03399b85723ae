-- Every day after a patient's first supply up to death or 2023-12-31, with its overdoses, by the
-- phase of treatment on the day before.
-- uses: covered_days, opioid_overdoses, death_dates
WITH followed AS (
    SELECT pat_id,
        unnest(generate_series(
            min(day) + 1, least(death_date, DATE '2023-12-31'), INTERVAL 1 DAY
        ))::DATE AS day
    FROM covered_days LEFT JOIN death_dates USING (pat_id)
    GROUP BY pat_id, death_date
)
SELECT
    CASE
        WHEN f.day - c.day = 1 THEN 'supplied'
        WHEN f.day - c.day <= 1 + 28 THEN 'just_stopped'
        ELSE 'off'
    END AS phase,
    count(DISTINCT f.pat_id) AS patient_count, count(*) AS person_days,
    count(o.day) AS overdose_count,
    overdose_count * 365250 / person_days AS overdoses_per_1000_years
FROM followed AS f
ASOF JOIN covered_days AS c ON c.pat_id = f.pat_id AND f.day > c.day
LEFT JOIN opioid_overdoses AS o ON o.pat_id = f.pat_id AND o.day = f.day
GROUP BY phase
