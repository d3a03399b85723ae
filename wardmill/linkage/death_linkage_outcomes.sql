-- What became of each line of the death manifest.
-- uses: best_death_lines, registry_entries
SELECT line_no,
    CASE
        WHEN ndi_status_code IS DISTINCT FROM 1 THEN 'not_presumed'
        WHEN winning_line <> line_no THEN 'outscored'
        WHEN patient_count = 0 THEN 'no_patient'
        WHEN patient_count = 1 THEN 'linked'
        ELSE 'shared_number'
    END AS outcome,
    winning_line, patient_count
FROM (
    SELECT *,
        (SELECT line_no FROM best_death_lines WHERE pat_mrn_id = m.pat_mrn_id) AS winning_line,
        (SELECT count(DISTINCT pat_id) FROM registry_entries WHERE pat_mrn_id = m.pat_mrn_id)
            AS patient_count
    FROM death_manifest AS m
)
