-- Each delivered state of an encounter once, with where a landing of 2024 puts it.
SELECT DISTINCT pat_enc_csn_id, loaded_at,
    CASE
        WHEN contact_date IS NULL THEN 'undated'
        WHEN year(contact_date) BETWEEN 2012 AND 2024 THEN 'landed'
        ELSE 'out_of_range'
    END AS destination,
    year(contact_date) AS year, pat_id, contact_date, department_name, appt_status_nm, tot_chgs
FROM encounters
