-- Opioid-related emergency visits before June 2024, and how soon a treatment visit followed.
-- uses: emergency_visits, staged_diagnoses
SELECT date_trunc('quarter', emer_adm_date)::DATE AS visit_quarter, count(*) AS visit_count,
    count(*) FILTER (delay <= 7) AS followed_7d, count(*) FILTER (delay <= 30) AS followed_30d,
    followed_30d / visit_count AS rate_30d, avg(delay) FILTER (delay <= 30) AS mean_delay_days
FROM (
    SELECT emer_adm_date,
        (
            SELECT min(appt_time)::DATE FROM current_encounters
            WHERE pat_id = v.pat_id AND appt_time > v.emer_adm_date
                AND department_name = 'START' AND appt_status_nm = 'Completed'
        ) - emer_adm_date::DATE AS delay
    FROM emergency_visits AS v
    WHERE emer_adm_date < DATE '2024-06-01' AND pat_enc_csn_id IN (
        SELECT pat_enc_csn_id FROM staged_diagnoses WHERE substance_type = 'opioid'
    )
)
GROUP BY visit_quarter
