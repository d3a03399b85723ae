-- Each patient's first diagnosis date for each substance.
-- uses: staged_diagnoses
SELECT *
FROM (SELECT pat_id, substance_type, dx_date FROM staged_diagnoses)
PIVOT (min(dx_date) FOR substance_type IN (
    'alcohol', 'opioid', 'cannabis', 'sedative', 'cocaine', 'other_stimulant', 'methamphetamine',
    'hallucinogen', 'nicotine', 'inhalant', 'other_psychoactive'
))
JOIN (
    SELECT pat_id, count(DISTINCT substance_type) AS substance_count,
        first(substance_type ORDER BY dx_date, substance_type) AS first_substance,
        min(dx_date) FILTER (overdose_yn = 'y') AS first_overdose
    FROM staged_diagnoses
    GROUP BY pat_id
) USING (pat_id)
