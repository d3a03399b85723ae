-- Registry members without a date of death who were not seen after 2023.
-- uses: registry_entries, death_dates, current_encounters
SELECT *
FROM (
    SELECT pat_id, bool_or(in_sud) AS in_sud, bool_or(in_hcv) AS in_hcv, bool_or(in_hiv) AS in_hiv,
        (
            SELECT max(contact_date)::DATE FROM current_encounters
            WHERE pat_id = r.pat_id
                AND (appt_status_nm = 'Completed' OR hosp_admsn_time IS NOT NULL)
        ) AS last_seen
    FROM registry_entries AS r
    WHERE pat_id IS NOT NULL AND pat_id NOT IN (SELECT pat_id FROM death_dates)
    GROUP BY pat_id
)
WHERE last_seen IS NULL OR last_seen <= DATE '2023-12-31'
