-- Diagnoses, orders and scores that name another patient than their encounter now does.
-- uses: current_encounters
SELECT table_name, pat_enc_csn_id, filed.pat_id, e.pat_id AS encounter_pat_id, count(*) AS row_count
FROM (
    SELECT 'diagnoses' AS table_name, pat_enc_csn_id, pat_id FROM diagnoses
    UNION ALL SELECT 'medications', pat_enc_csn_id, pat_id FROM medications
    UNION ALL SELECT 'flowsheets', pat_enc_csn_id, pat_id FROM flowsheets
) AS filed
JOIN current_encounters AS e USING (pat_enc_csn_id)
WHERE filed.pat_id <> e.pat_id
GROUP BY ALL
