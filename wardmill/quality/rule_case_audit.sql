-- Rows by the label that they get and the one they would get if case were ignored.
-- uses: row_labels
SELECT rule_set, strict_label, relaxed_label, count(*) AS row_count
FROM (
    SELECT [ethnic_group_nm, patient_race, language_nm, marital_status_nm] AS given FROM patients
    UNION ALL
    SELECT [department_name, product_type_nm, payor_name] FROM encounters
)
JOIN row_labels ON inputs IS NOT DISTINCT FROM given
GROUP BY ALL
