-- Encounter rows with an emergency admission or in an emergency department.
SELECT pat_id, pat_enc_csn_id, emer_adm_date, hosp_disch_time AS emer_disch_time,
    rsn_for_visit_list AS emer_rsn_visit, other_rsn_list AS emer_rsn_other,
    if(inp_adm_date IS NULL, 'n', 'y') AS emer_hospitalized_yn
FROM encounters
WHERE emer_adm_date IS NOT NULL OR department_name IN ('EMERGENCY', 'URGENT CARE CENTER MAIN')
