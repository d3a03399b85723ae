-- For each combination of rule inputs that occurs, the label of every rule set: strict, and
-- relaxed, which ignores case and surrounding spaces.
-- uses: label_rules
WITH combinations AS (
    SELECT DISTINCT
        ['ethnic_group_nm', 'patient_race', 'language_nm', 'marital_status_nm'] AS names,
        [ethnic_group_nm, patient_race, language_nm, marital_status_nm] AS inputs
    FROM patients
    UNION ALL
    SELECT DISTINCT ['department_name', 'product_type_nm', 'payor_name'],
        [department_name, product_type_nm, payor_name]
    FROM encounters
),
tried AS (
    SELECT *, inputs[list_position(names, reads)] AS input,
        if(rule_set = 'pcmh_parent', NULL, 'unknown') AS fallback
    FROM combinations JOIN label_rules ON list_contains(names, reads)
)
SELECT inputs, rule_set,
    ifnull(arg_min(label, rank) FILTER (regexp_full_match(input, pattern, 's')), fallback)
        AS strict_label,
    ifnull(
        arg_min(label, rank) FILTER (regexp_full_match(trim(input, ' '), pattern, 'si')), fallback
    ) AS relaxed_label
FROM tried
GROUP BY inputs, rule_set, fallback
