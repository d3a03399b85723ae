-- The mart rows that the deliveries after 2024-03-31 insert or change.
-- uses: treatment_mart_editions, opioid_treatment_mart
WITH earlier AS (SELECT * EXCLUDE (edition) FROM treatment_mart_editions WHERE edition = 'march')
SELECT n.pat_enc_csn_id, if(o.pat_enc_csn_id IS NULL, 'insert', 'update') AS change_type,
    n.pat_id, n.appt_status_nm, n.emer_adm_date, n.bup_previous_time,
    o.appt_status_nm AS old_appt_status_nm, o.emer_adm_date AS old_emer_adm_date,
    o.bup_previous_time AS old_bup_previous_time
FROM (SELECT * FROM opioid_treatment_mart EXCEPT SELECT * FROM earlier) AS n
LEFT JOIN earlier AS o ON o.pat_enc_csn_id = n.pat_enc_csn_id
