-- One row per encounter and fault in its times.
-- uses: current_encounters
SELECT *
FROM (
    SELECT pat_enc_csn_id,
        unnest([
            if(hosp_disch_time < hosp_admsn_time, 'discharge_before_admission', NULL),
            if(hosp_admsn_time < adt_arrival_time, 'admission_before_arrival', NULL),
            if(inp_adm_date > hosp_disch_time, 'inpatient_after_discharge', NULL),
            if(appt_time::DATE <> contact_date::DATE, 'appointment_on_other_day', NULL)
        ]) AS fault,
        pat_id
    FROM current_encounters
)
WHERE fault IS NOT NULL
UNION ALL
SELECT DISTINCT e.pat_enc_csn_id, 'overlapping_stay', e.pat_id
FROM current_encounters AS e
JOIN current_encounters AS other ON other.pat_id = e.pat_id
WHERE e.inp_adm_date > other.inp_adm_date AND e.inp_adm_date < other.hosp_disch_time
