-- One row per dated diagnosis row and substance that it indicates.
-- uses: substance_rules
SELECT pat_id, pat_enc_csn_id, substance_type, current_icd10_list AS icd10,
    contact_date::DATE AS dx_date,
    if(contains(current_icd10_list, 'T.'), 'y', 'n') AS overdose_yn
FROM diagnoses
JOIN substance_rules
    ON (contains(current_icd10_list, category) OR regexp_matches(dx_name, named_by))
    AND (excluded_by IS NULL OR NOT regexp_matches(dx_name, excluded_by))
WHERE contact_date IS NOT NULL
