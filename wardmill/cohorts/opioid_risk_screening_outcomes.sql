-- Patients by the risk band of their first screening, and their first opioid diagnosis.
-- uses: staged_diagnoses
WITH screened AS (
    SELECT DISTINCT ON (pat_id) pat_id, recorded_time::DATE AS day,
        TRY_CAST(trim(meas_value, ' ') AS INTEGER) AS score
    FROM flowsheets
    WHERE flo_meas_id = 25822 AND pat_id IS NOT NULL AND recorded_time IS NOT NULL
        AND regexp_full_match(trim(meas_value, ' '), '[0-9]{1,2}')
    ORDER BY recorded_time, score DESC
),
diagnosed AS (
    SELECT pat_id, min(dx_date) AS onset FROM staged_diagnoses WHERE substance_type = 'opioid'
    GROUP BY ALL
)
SELECT CASE WHEN score < 4 THEN 'low' WHEN score < 8 THEN 'moderate' ELSE 'high' END AS risk_band,
    count(*) AS patient_count, count(*) FILTER (onset <= day) AS already_diagnosed,
    count(*) FILTER (onset BETWEEN day + 1 AND day + 365) AS newly_diagnosed,
    newly_diagnosed / nullif(patient_count - already_diagnosed, 0) AS incidence
FROM screened LEFT JOIN diagnosed USING (pat_id)
WHERE day + 365 <= DATE '2024-06-30'
GROUP BY risk_band
