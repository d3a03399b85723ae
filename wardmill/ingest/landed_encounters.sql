-- The encounters that a backfill of 2024-06-30 lands.
SELECT pat_id, hsp_account_id, pat_enc_csn_id, contact_date, year(contact_date) AS year,
    * EXCLUDE (pat_id, hsp_account_id, pat_enc_csn_id, contact_date, loaded_at),
    DATE '2024-06-30' AS loaded_at
FROM encounters
WHERE year(contact_date) BETWEEN 2012 AND 2024
