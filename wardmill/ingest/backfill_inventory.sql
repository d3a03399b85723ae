-- Rows and patients by table and year after a backfill of 2024-06-30.
-- uses: registry_rows
SELECT table_name, year, count(*) AS row_count, count(DISTINCT pat_id) AS patient_count,
    DATE '2024-06-30' AS loaded_at
FROM registry_rows
WHERE lands
GROUP BY ALL
