-- Emergency visits in the 180 days before and after each patient's latest bridge contact.
-- uses: emergency_visits
WITH contacts AS (
    SELECT DISTINCT ON (pat_id) pat_id, enroll_status_name, enroll_start_dt::DATE AS start_day
    FROM bridge_enrollment
    WHERE pat_id IS NOT NULL AND enroll_start_dt IS NOT NULL
    ORDER BY enroll_start_dt DESC, enroll_status_name DESC NULLS LAST
),
counted AS (
    SELECT pat_id, enroll_status_name,
        count(*) FILTER (start_day - emer_adm_date::DATE BETWEEN 1 AND 180) AS earlier,
        count(*) FILTER (emer_adm_date::DATE - start_day BETWEEN 1 AND 180) AS later
    FROM contacts LEFT JOIN emergency_visits USING (pat_id)
    WHERE start_day <= DATE '2024-01-01'
    GROUP BY ALL
)
SELECT enroll_status_name, count(*) AS patient_count,
    sum(earlier)::BIGINT AS visits_before, sum(later)::BIGINT AS visits_after,
    count(*) FILTER (later < earlier) AS patients_fewer,
    count(*) FILTER (later > earlier) AS patients_more
FROM counted
GROUP BY ALL
