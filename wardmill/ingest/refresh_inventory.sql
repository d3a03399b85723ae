-- Rows and patients by table and year after a backfill of 2024-01-31 and a refresh of 2024-06-30.
-- uses: registry_rows
SELECT table_name, year, count(*) AS row_count, count(DISTINCT pat_id) AS patient_count,
    if(yearly AND year < 2024, DATE '2024-01-31', DATE '2024-06-30') AS loaded_at
FROM registry_rows
WHERE lands AND NOT (yearly AND year < 2024 AND delivered > DATE '2024-01-31')
GROUP BY ALL
