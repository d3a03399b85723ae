-- Every upstream row of the registry with its year, and whether a backfill of 2024 lands it.
-- uses: dated_medications
SELECT *, wanted AND (NOT yearly OR ifnull(year BETWEEN 2012 AND 2024, false)) AS lands
FROM (
    SELECT 'encounters', year(contact_date), pat_id, loaded_at, true, true FROM encounters
    UNION ALL
    SELECT 'medications', year, pat_id, loaded_at, true, true FROM dated_medications
    UNION ALL
    SELECT 'flowsheets', year(recorded_time), pat_id, loaded_at, true,
        ifnull(flo_meas_id IN (25822, 907040, 398011), false)
    FROM flowsheets
    UNION ALL
    SELECT 'diagnoses', year(contact_date), pat_id, loaded_at, false, true FROM diagnoses
    UNION ALL
    SELECT 'patients', NULL, pat_id, loaded_at, false, true FROM patients
    UNION ALL
    SELECT 'bridge_enrollment', NULL, pat_id, loaded_at, false, true FROM bridge_enrollment
) AS stacked (table_name, year, pat_id, delivered, yearly, wanted)
