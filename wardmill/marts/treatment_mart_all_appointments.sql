-- All treatment appointments, with nulls where no visit or order came before.
-- uses: treatment_mart_editions
SELECT * EXCLUDE (edition) FROM treatment_mart_editions WHERE edition = 'all'
