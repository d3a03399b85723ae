-- Each discharged emergency visit with the patient's next one.
-- uses: emergency_visits
SELECT DISTINCT ON (v.pat_enc_csn_id) v.pat_enc_csn_id, v.pat_id, v.hosp_disch_time,
    n.pat_enc_csn_id AS next_enc_id, n.emer_adm_date AS next_adm_date,
    ifnull(n.emer_adm_date <= v.hosp_disch_time + INTERVAL 72 HOUR, false) AS within_72h,
    ifnull(n.emer_adm_date <= v.hosp_disch_time + INTERVAL 720 HOUR, false) AS within_30d
FROM emergency_visits AS v
LEFT JOIN emergency_visits AS n ON n.pat_id = v.pat_id AND n.emer_adm_date > v.hosp_disch_time
WHERE v.hosp_disch_time >= v.emer_adm_date
ORDER BY n.emer_adm_date, n.pat_enc_csn_id
