-- The staged encounter table.
-- uses: classified_encounters
SELECT * EXCLUDE (loaded_at) FROM classified_encounters
