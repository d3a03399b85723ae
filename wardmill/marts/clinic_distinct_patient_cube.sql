-- Rows and distinct patients by clinic, race and year, with marked subtotals.
-- uses: dated_denominators
SELECT grouping(department_name, raceth, contact_year)::INTEGER AS subtotal_id,
    department_name, raceth, contact_year,
    count(*) AS row_count, count(DISTINCT pat_id) AS patient_count
FROM dated_denominators
GROUP BY CUBE (department_name, raceth, contact_year)
