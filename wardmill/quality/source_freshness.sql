-- The age on 2024-06-30 of each registry table's newest delivery.
-- uses: registry_rows
SELECT table_name, max(delivered) AS newest_loaded_at,
    DATE '2024-06-30' - newest_loaded_at AS age_days,
    if(age_days <= 30, 'pass', 'error') AS status
FROM unnest([
    'bridge_enrollment', 'diagnoses', 'encounters', 'flowsheets', 'medications', 'patients'
]) AS names (table_name)
LEFT JOIN registry_rows USING (table_name)
GROUP BY table_name
