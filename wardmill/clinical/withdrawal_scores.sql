-- Opioid and alcohol withdrawal values that are scores.
SELECT pat_id, pat_enc_csn_id, flo_meas_id, recorded_time,
    TRY_CAST(trim(meas_value, ' ') AS INTEGER) AS score
FROM flowsheets
WHERE flo_meas_id IN (907040, 398011)
    AND recorded_time IS NOT NULL
    AND regexp_full_match(trim(meas_value, ' '), '[0-9]{1,2}')
