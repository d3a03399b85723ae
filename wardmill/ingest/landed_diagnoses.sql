-- The diagnoses that a run of 2024-06-30 lands: all of them.
SELECT pat_id, pat_enc_csn_id, year(contact_date) AS year,
    * EXCLUDE (pat_id, pat_enc_csn_id, loaded_at), DATE '2024-06-30' AS loaded_at
FROM diagnoses
