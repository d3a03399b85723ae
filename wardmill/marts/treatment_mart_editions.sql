-- The treatment mart in four editions: 'standard'; 'all', which keeps appointments without earlier
-- events; 'march', from what was delivered by 2024-03-31; and 'landed', from the landed years.
-- uses: classified_encounters, dated_medications, staged_patients
WITH editions AS (SELECT unnest(['standard', 'all', 'march', 'landed']) AS edition),
seen AS (
    SELECT *
    FROM classified_encounters
    JOIN editions
        ON (edition <> 'march' OR loaded_at <= DATE '2024-03-31')
        AND (edition <> 'landed' OR year BETWEEN 2012 AND 2024)
),
ordered AS (
    SELECT DISTINCT edition, pat_id, order_inst
    FROM dated_medications
    JOIN editions
        ON (edition <> 'march' OR loaded_at <= DATE '2024-03-31')
        AND (edition <> 'landed' OR year BETWEEN 2012 AND 2024)
    WHERE atc_code IN ('N07BC01', 'N07BC51') AND order_status_nm <> 'Canceled'
        AND order_inst IS NOT NULL
),
admitted AS (
    SELECT DISTINCT edition, pat_id, emer_adm_date FROM seen WHERE emer_adm_date IS NOT NULL
),
booked AS (
    SELECT a.*, o.order_inst AS last_order, v.emer_adm_date AS last_admission
    FROM (SELECT * FROM seen WHERE department_name = 'START') AS a
    ASOF LEFT JOIN ordered AS o
        ON o.edition = a.edition AND o.pat_id = a.pat_id AND a.appt_time > o.order_inst
    ASOF LEFT JOIN admitted AS v
        ON v.edition = a.edition AND v.pat_id = a.pat_id AND a.appt_time > v.emer_adm_date
),
candidates AS (
    SELECT a.edition, v.pat_enc_csn_id AS visit_id,
        a.pat_id, a.pat_enc_csn_id, a.day_of_week, a.year, a.appt_time, a.appt_status_nm,
        a.rsn_for_visit_list, a.other_rsn_list, a.insurance_class,
        a.last_order AS bup_previous_time, v.emer_adm_date,
        if(v.emer_adm_date IS NULL, NULL, if(v.inp_adm_date IS NULL, 'n', 'y'))
            AS emer_hospitalized_yn,
        v.hosp_disch_time AS emer_disch_time, v.rsn_for_visit_list AS emer_rsn_visit,
        v.other_rsn_list AS emer_rsn_other, b.enroll_status_name AS bridge_status,
        b.enroll_start_dt AS bridge_start_date, b.enroll_end_dt AS bridge_end_date,
        p.* EXCLUDE (pat_id, birth_date)
    FROM booked AS a
    LEFT JOIN seen AS v
        ON v.edition = a.edition AND v.pat_id = a.pat_id AND v.emer_adm_date = a.last_admission
    LEFT JOIN bridge_enrollment AS b ON b.pat_id = a.pat_id
    LEFT JOIN staged_patients AS p ON p.pat_id = a.pat_id
    WHERE a.edition = 'all' OR (a.last_order IS NOT NULL AND a.last_admission IS NOT NULL)
)
SELECT DISTINCT ON (edition, pat_enc_csn_id) * EXCLUDE (visit_id), 1::BIGINT AS obot_appts_ed_seq
FROM candidates
ORDER BY emer_adm_date DESC NULLS LAST, visit_id DESC NULLS LAST,
    bup_previous_time DESC NULLS LAST, appt_time DESC NULLS LAST,
    appt_status_nm IS DISTINCT FROM 'Scheduled' DESC, COLUMNS(*) DESC NULLS LAST
