-- Encounter rows with weekday, length of stay, flags and labels, and their delivery date.
-- uses: strict_labels
SELECT pat_id, hsp_account_id, pat_enc_csn_id,
    contact_date::DATE AS contact_date, year(contact_date) AS year,
    encounters.* EXCLUDE (
        pat_id, hsp_account_id, pat_enc_csn_id, contact_date, product_type_nm, payor_name
    ),
    strftime(contact_date, '%A') AS day_of_week,
    (floor(epoch(hosp_disch_time) / 60) - floor(epoch(hosp_admsn_time) / 60))::BIGINT
        AS hosp_los_mins,
    (floor(epoch(hosp_disch_time) / 3600) - floor(epoch(hosp_admsn_time) / 3600))::BIGINT
        AS hosp_los_hrs,
    hosp_disch_time::DATE - hosp_admsn_time::DATE AS hosp_los_days,
    if(adt_arrival_time IS NOT NULL AND hosp_admsn_time IS NULL, 1, NULL)
        AS left_before_roomed_flag,
    -- Encounter types in which patient and clinician meet in any way, and then the remote ones.
    if(enc_type_nm IN (
        'TH-Phone', 'TH-Video', 'Telemedicine', 'Initial consult', 'Anti-coag visit',
        'Procedure visit', 'Office Visit', 'Routine Prenatal', 'Initial Prenatal',
        'Postpartum Visit', 'Walk-In', 'Nurse Only', 'Social Work', 'Surgical Consult',
        'Clinical Support', 'Pre-OP Evaluation', 'Hospital Encounter', 'Appointment', 'SBIRT'
    ), 1, NULL) AS face_to_face_flag,
    if(enc_type_nm IN ('TH-Phone', 'TH-Video', 'Telemedicine'), 1, NULL) AS telehealth_flag,
    labels['pcmh_parent'] AS pcmh_parent,
    labels['insurance_class'] AS insurance_class
FROM encounters
JOIN strict_labels ON inputs IS NOT DISTINCT FROM [department_name, product_type_nm, payor_name]
