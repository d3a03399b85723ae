-- Hospitalizations that ended by 2024-05-31, and those that an admission followed within 30 days.
-- A stay without a valid discharge can be a readmission, but leaves its hospitalization open.
-- uses: current_encounters
WITH stays AS (
    SELECT pat_id, inp_adm_date::DATE AS admitted,
        ifnull(hosp_disch_time < inp_adm_date, true) AS is_open,
        if(is_open, inp_adm_date, hosp_disch_time)::DATE AS discharged
    FROM current_encounters
    WHERE pat_id IS NOT NULL AND inp_adm_date IS NOT NULL
),
final_discharges AS (
    SELECT s.pat_id, s.discharged, bool_or(o.admitted - s.discharged BETWEEN 1 AND 30) AS readmitted
    FROM stays AS s JOIN stays AS o USING (pat_id)
    GROUP BY ALL
    HAVING NOT bool_or(o.admitted <= s.discharged AND o.discharged > s.discharged)
),
left_open AS (
    SELECT f.pat_id, f.discharged
    FROM (SELECT * FROM stays WHERE is_open) AS s
    ASOF JOIN final_discharges AS f ON f.pat_id = s.pat_id AND s.admitted <= f.discharged
)
SELECT year(discharged) AS year, count(*) AS hospitalization_count,
    count(*) FILTER (readmitted) AS readmitted_count,
    readmitted_count / hospitalization_count AS readmission_rate
FROM final_discharges ANTI JOIN left_open USING (pat_id, discharged)
WHERE discharged <= DATE '2024-05-31'
GROUP BY year
