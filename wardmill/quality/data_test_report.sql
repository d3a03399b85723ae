-- The number of failures and the status of each declared data test.
-- uses: data_test_failures
SELECT table_name, column_name, test_name,
    if(test_name = 'not_null', ifnull(sum(row_count), 0), count(row_count))::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM (
    VALUES
        ('stage_patients', 'pat_id', 'unique'),
        ('stage_patients', 'pat_id', 'not_null'),
        ('death_index_linkage', 'pat_id', 'unique'),
        ('death_index_linkage', 'pat_id', 'not_null'),
        ('bridge_enrollment', 'enroll_status_name', 'accepted_values')
) AS tests (table_name, column_name, test_name)
LEFT JOIN data_test_failures USING (table_name, column_name, test_name)
GROUP BY table_name, column_name, test_name
