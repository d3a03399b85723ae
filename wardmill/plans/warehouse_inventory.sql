-- Rows and patients of every relation after a full build of 2024-06-30.
-- uses: landed_encounters, landed_flowsheets, landed_medications, death_links
-- uses: staged_diagnoses, clinic_patient_cube, treatment_mart_editions
SELECT *
FROM (
    SELECT 'land_bridge_enrollment', 'landed', count(*), count(DISTINCT pat_id)
    FROM bridge_enrollment
    UNION ALL SELECT 'land_diagnoses', 'landed', count(*), count(DISTINCT pat_id) FROM diagnoses
    UNION ALL SELECT 'land_encounters', 'landed', count(*), count(DISTINCT pat_id)
    FROM landed_encounters
    UNION ALL SELECT 'land_flowsheets', 'landed', count(*), count(DISTINCT pat_id)
    FROM landed_flowsheets
    UNION ALL SELECT 'land_medications', 'landed', count(*), count(DISTINCT pat_id)
    FROM landed_medications
    UNION ALL SELECT 'land_patients', 'landed', count(*), count(DISTINCT pat_id) FROM patients
    UNION ALL SELECT 'land_providers', 'landed', count(*), NULL FROM providers
    UNION ALL SELECT 'death_index_linkage', 'landed', count(*), count(DISTINCT pat_id)
    FROM death_links
    UNION ALL SELECT 'clinic_denominators', 'landed', count(*), count(DISTINCT pat_id)
    FROM clinic_denominators
    UNION ALL SELECT 'stage_patients', 'table', count(*), count(DISTINCT pat_id) FROM patients
    UNION ALL SELECT 'stage_encounters', 'table', count(*), count(DISTINCT pat_id)
    FROM landed_encounters
    UNION ALL SELECT 'stage_diagnoses', 'table', count(*), count(DISTINCT pat_id)
    FROM staged_diagnoses
    UNION ALL SELECT 'stage_medication_orders', 'table', count(*), count(DISTINCT pat_id)
    FROM landed_medications WHERE order_status_nm <> 'Canceled'
    UNION ALL SELECT 'clinic_patient_cube', 'view', count(*), NULL FROM clinic_patient_cube
    UNION ALL SELECT 'opioid_treatment_mart', 'table', count(*), count(DISTINCT pat_id)
    FROM treatment_mart_editions WHERE edition = 'landed'
) AS relations (relation_name, kind, row_count, patient_count)
