-- One row per encounter and substance, whatever the case of the text.
-- uses: substance_rules
WITH matches AS (
    SELECT pat_enc_csn_id, substance_type, min(contact_date)::DATE AS dx_date,
        flatten(list(string_split(upper(ifnull(current_icd10_list, '')), ','))) AS items
    FROM (SELECT *, lower(ifnull(dx_name, '')) AS description FROM diagnoses)
    JOIN substance_rules
        ON (contains(upper(current_icd10_list), category) OR regexp_matches(description, named_by))
        AND (excluded_by IS NULL OR NOT regexp_matches(description, excluded_by))
    WHERE pat_enc_csn_id IS NOT NULL AND contact_date IS NOT NULL
    GROUP BY ALL
),
coded AS (
    SELECT *, list_sort(list_distinct([nullif(trim(item, ' '), '') FOR item IN items])) AS codes
    FROM matches
)
SELECT pat_enc_csn_id, substance_type, dx_date,
    nullif(array_to_string(codes, ', '), '') AS icd10,
    if(list_bool_or([
        code LIKE 'T.%' OR (regexp_matches(code, '^T[0-9]{2}') AND code[2:3] BETWEEN '36' AND '65')
        FOR code IN codes
    ]), 'y', 'n') AS overdose_yn
FROM coded
