-- Patients who were present on a day after their linked date of death.
-- uses: death_dates, current_encounters
SELECT pat_id, death_date, count(*) AS encounter_count,
    min(contact_date)::DATE AS first_seen, max(contact_date)::DATE AS last_seen,
    last_seen - death_date AS days_after
FROM death_dates JOIN current_encounters USING (pat_id)
WHERE contact_date::DATE > death_date
    AND (appt_status_nm = 'Completed' OR hosp_admsn_time IS NOT NULL)
GROUP BY pat_id, death_date
