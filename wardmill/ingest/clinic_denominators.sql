-- Primary-care visits with date text and one race and ethnicity label.
SELECT
    if(pat_id IN ('', 'NA', 'N/A', 'NULL'), NULL, pat_id) AS pat_id,
    pat_enc_csn_id,
    if(contact_date IN ('', 'NA', 'N/A', 'NULL'), NULL, string_split(contact_date, ' ')[1])
        AS contact_date,
    if(department_name IN ('', 'NA', 'N/A', 'NULL'), NULL, department_name) AS department_name,
    CASE 1
        WHEN white_flag THEN 'NH White'
        WHEN african_american_flag THEN 'NH Black'
        WHEN other_flag THEN 'NH Other'
        WHEN hispanic_flag THEN 'Hispanic'
        ELSE 'Unknown'
    END AS raceth
FROM clinic_visits
