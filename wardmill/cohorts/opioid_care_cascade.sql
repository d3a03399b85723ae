-- Patients who reached each stage of care, by year of first opioid diagnosis.
-- uses: staged_diagnoses, current_encounters, buprenorphine_orders
WITH diagnosed AS (
    SELECT pat_id, min(dx_date) AS diagnosed_on
    FROM staged_diagnoses
    WHERE substance_type = 'opioid' AND pat_id IS NOT NULL
    GROUP BY ALL
),
seen AS (
    SELECT d.*, min(appt_time)::DATE AS booked_on,
        (min(appt_time) FILTER (appt_status_nm = 'Completed'))::DATE AS attended_on
    FROM diagnosed AS d
    LEFT JOIN current_encounters AS e
        ON e.pat_id = d.pat_id AND department_name = 'START' AND appt_time >= diagnosed_on
    GROUP BY ALL
),
medicated AS (
    SELECT s.*, min(order_inst)::DATE AS medicated_on
    FROM seen AS s
    LEFT JOIN buprenorphine_orders AS o ON o.pat_id = s.pat_id AND order_inst >= attended_on
    GROUP BY ALL
),
retained AS (
    SELECT m.*, min(order_inst)::DATE AS retained_on
    FROM medicated AS m
    LEFT JOIN buprenorphine_orders AS o
        ON o.pat_id = m.pat_id
        AND order_inst::DATE BETWEEN medicated_on + 180 AND medicated_on + 270
    GROUP BY ALL
)
SELECT year(diagnosed_on) AS diagnosis_year, count(*) AS diagnosed, count(booked_on) AS booked,
    count(attended_on) AS attended, count(medicated_on) AS medicated, count(retained_on) AS retained
FROM retained
GROUP BY ALL
