-- The main columns of each encounter's current state.
-- uses: current_encounters
SELECT pat_enc_csn_id, pat_id, year(contact_date) AS year, contact_date, department_name, appt_time,
    appt_status_nm, inp_adm_date, hosp_disch_time, tot_chgs, loaded_at
FROM current_encounters
