-- For each link, the rows without a value and those whose value has no key.
WITH known AS (
    SELECT 'pat_id' AS kind, pat_id AS value FROM patients
    UNION SELECT 'pat_enc_csn_id', pat_enc_csn_id::VARCHAR FROM encounters
    UNION SELECT 'prov_id', prov_id FROM providers
),
links (table_name, column_name, kind, items) AS (
    SELECT 'encounters', 'pat_id', 'pat_id', list(pat_id) FROM encounters
    UNION ALL SELECT 'diagnoses', 'pat_id', 'pat_id', list(pat_id) FROM diagnoses
    UNION ALL SELECT 'medications', 'pat_id', 'pat_id', list(pat_id) FROM medications
    UNION ALL SELECT 'flowsheets', 'pat_id', 'pat_id', list(pat_id) FROM flowsheets
    UNION ALL SELECT 'bridge_enrollment', 'pat_id', 'pat_id', list(pat_id) FROM bridge_enrollment
    UNION ALL SELECT 'diagnoses', 'pat_enc_csn_id', 'pat_enc_csn_id', list(pat_enc_csn_id::VARCHAR)
    FROM diagnoses
    UNION ALL SELECT 'medications', 'pat_enc_csn_id', 'pat_enc_csn_id',
        list(pat_enc_csn_id::VARCHAR)
    FROM medications
    UNION ALL SELECT 'flowsheets', 'pat_enc_csn_id', 'pat_enc_csn_id', list(pat_enc_csn_id::VARCHAR)
    FROM flowsheets
    UNION ALL SELECT 'encounters', 'visit_prov_id', 'prov_id', list(visit_prov_id) FROM encounters
    UNION ALL SELECT 'encounters', 'pcp_prov_id', 'prov_id', list(pcp_prov_id) FROM encounters
    UNION ALL SELECT 'encounters', 'admission_prov_id', 'prov_id', list(admission_prov_id)
    FROM encounters
    UNION ALL SELECT 'encounters', 'bill_attend_prov_id', 'prov_id', list(bill_attend_prov_id)
    FROM encounters
),
orphans AS (
    SELECT *
    FROM (SELECT table_name, column_name, kind, unnest(items) AS value FROM links)
    ANTI JOIN known USING (kind, value)
)
SELECT table_name, column_name, row_count, null_rows,
    count(value) AS orphan_rows, count(DISTINCT value) AS orphan_values
FROM (
    SELECT table_name, column_name, ifnull(len(items), 0) AS row_count,
        ifnull(len(items) - list_count(items), 0) AS null_rows
    FROM links
)
LEFT JOIN orphans USING (table_name, column_name)
GROUP BY ALL
