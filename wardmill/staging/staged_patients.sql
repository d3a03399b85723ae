-- Patient rows with their age in 2024 and grouped demographics.
-- uses: strict_labels
SELECT pat_id, birth_date::DATE AS birth_date, 2024 - year(birth_date) AS age_yrs,
    ifnull(pat_sex, 'unknown') AS sex,
    labels['raceth'] AS raceth,
    labels['language_primary'] AS language_primary,
    labels['relationship_status'] AS relationship_status
FROM patients
JOIN strict_labels
    ON inputs IS NOT DISTINCT FROM [ethnic_group_nm, patient_race, language_nm, marital_status_nm]
