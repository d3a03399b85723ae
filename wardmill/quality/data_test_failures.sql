-- The values that break the declared data tests.
-- uses: death_links
WITH ids AS (
    SELECT 'stage_patients' AS table_name, pat_id FROM patients
    UNION ALL
    SELECT 'death_index_linkage', pat_id FROM death_links
)
SELECT table_name, 'pat_id' AS column_name, if(pat_id IS NULL, 'not_null', 'unique') AS test_name,
    pat_id AS bad_value, count(*) AS row_count
FROM ids
GROUP BY table_name, pat_id
HAVING pat_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'bridge_enrollment', 'enroll_status_name', 'accepted_values', enroll_status_name, count(*)
FROM bridge_enrollment
-- The statuses that a bridge clinic contact may have.
WHERE enroll_status_name NOT IN (
    'Interested', 'Declined', 'Ineligible - did not meet full criteria',
    'Enrolled', 'Withdrawn', 'Completed'
)
GROUP BY enroll_status_name
