-- The rows of the yearly tables by what the landing rules of 2024 do with them.
-- uses: registry_rows
SELECT table_name, year,
    CASE
        WHEN NOT wanted THEN 'other_measure'
        WHEN year IS NULL THEN 'undated'
        WHEN year < 2012 THEN 'too_early'
        WHEN year > 2024 THEN 'future'
        WHEN year(delivered) > year THEN 'backfill_only'
        ELSE 'routine'
    END AS outcome,
    count(*) AS row_count
FROM registry_rows
WHERE yearly
GROUP BY ALL
