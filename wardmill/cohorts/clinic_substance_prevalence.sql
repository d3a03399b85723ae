-- Primary-care patients by clinic, year and race, and those diagnosed by that year.
-- uses: dated_denominators, staged_diagnoses
SELECT department_name, contact_year, raceth, count(DISTINCT v.pat_id) AS patient_count,
    count(DISTINCT d.pat_id) AS any_count,
    count(DISTINCT d.pat_id) FILTER (substance_type = 'opioid') AS opioid_count,
    count(DISTINCT d.pat_id) FILTER (substance_type = 'alcohol') AS alcohol_count,
    1000 * opioid_count / patient_count AS opioid_per_1000
FROM dated_denominators AS v
LEFT JOIN staged_diagnoses AS d ON d.pat_id = v.pat_id AND year(dx_date) <= contact_year
WHERE v.pat_id IS NOT NULL AND contact_year IS NOT NULL
GROUP BY department_name, contact_year, raceth
