-- The current state of every emergency visit of a known patient.
-- uses: current_encounters
SELECT * FROM current_encounters WHERE pat_id IS NOT NULL AND emer_adm_date IS NOT NULL
