-- The published cube, which counts rows and does not mark its subtotals.
-- uses: clinic_distinct_patient_cube
SELECT department_name, raceth, contact_year, row_count AS unique_patient_count
FROM clinic_distinct_patient_cube
