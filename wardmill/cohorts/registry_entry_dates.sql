-- When and why each patient qualified for the registry, and whether it lists them.
-- uses: staged_diagnoses, staged_medication_orders, buprenorphine_orders
WITH evidence AS (
    SELECT pat_id, dx_date AS day, 1 AS rank, 'diagnosis' AS reason FROM staged_diagnoses
    UNION ALL
    SELECT pat_id, order_inst::DATE, 2, 'buprenorphine' FROM buprenorphine_orders
    UNION ALL
    SELECT pat_id, order_inst::DATE, 3, 'naloxone'
    FROM staged_medication_orders
    WHERE atc_code = 'V03AB15'
        AND pat_enc_csn_id IN (
            SELECT pat_enc_csn_id FROM encounters WHERE emer_adm_date IS NOT NULL
        )
)
SELECT pat_id, day AS entry_date, reason AS entry_reason, ifnull(listed, false) AS is_listed
FROM (SELECT DISTINCT ON (pat_id) * FROM evidence WHERE day IS NOT NULL ORDER BY day, rank)
FULL JOIN (SELECT DISTINCT pat_id, true AS listed FROM patients) USING (pat_id)
WHERE pat_id IS NOT NULL
