-- Completed visits and distinct, new and cumulative patients per clinic and month.
-- uses: classified_encounters
WITH visits AS (
    SELECT pcmh_parent, pat_id, date_trunc('month', contact_date)::DATE AS contact_month,
        min(contact_month) OVER (PARTITION BY pcmh_parent, pat_id) AS first_month
    FROM (SELECT DISTINCT ON (pat_enc_csn_id) * FROM classified_encounters ORDER BY loaded_at DESC)
    WHERE pcmh_parent IS NOT NULL AND pat_id IS NOT NULL AND contact_date IS NOT NULL
        AND appt_status_nm = 'Completed'
)
SELECT pcmh_parent, contact_month, count(*) AS visit_count, count(DISTINCT pat_id) AS patient_count,
    count(DISTINCT pat_id) FILTER (first_month = contact_month) AS new_patient_count,
    (
        SELECT count(DISTINCT pat_id) FROM visits
        WHERE pcmh_parent = v.pcmh_parent AND contact_month <= v.contact_month
    ) AS patients_to_date
FROM visits AS v
GROUP BY pcmh_parent, contact_month
