-- The orders that a backfill of 2024-06-30 lands.
-- uses: dated_medications
SELECT * REPLACE (
    start_date::DATE AS start_date, end_date::DATE AS end_date, DATE '2024-06-30' AS loaded_at
)
FROM dated_medications
WHERE year BETWEEN 2012 AND 2024
