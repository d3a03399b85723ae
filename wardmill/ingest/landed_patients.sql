-- The patients that a run of 2024-06-30 lands, without record numbers.
SELECT * EXCLUDE (pat_mrn_id) REPLACE (DATE '2024-06-30' AS loaded_at) FROM patients
