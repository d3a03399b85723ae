-- No-show rates of the treatment mart with nested subtotals.
-- uses: opioid_treatment_mart
SELECT (3 - grouping(year) - grouping(insurance_class) - grouping(raceth))::INTEGER AS detail_level,
    year, insurance_class, raceth, count(*) AS appointment_count,
    count(*) FILTER (appt_status_nm = 'Completed') AS completed_count,
    count(*) FILTER (appt_status_nm = 'No Show') AS no_show_count,
    count(DISTINCT pat_id) AS patient_count,
    no_show_count / nullif(completed_count + no_show_count, 0) AS no_show_rate
FROM opioid_treatment_mart
GROUP BY ROLLUP (year, insurance_class, raceth)
