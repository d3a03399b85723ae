-- One row per item of each diagnosis's code list.
SELECT pat_id, contact_date, upper(trim(item, ' ')) AS code
FROM (SELECT *, unnest(string_split(current_icd10_list, ',')) AS item FROM diagnoses)
WHERE trim(item, ' ') <> ''
