-- Each department's admissions, discharges and inpatients for every day up to 2024-06-30.
-- uses: current_encounters
WITH stays AS (
    SELECT department_name, inp_adm_date::DATE AS admitted, hosp_disch_time::DATE AS discharged
    FROM current_encounters
    WHERE hosp_disch_time >= inp_adm_date
),
calendar AS (
    SELECT department_name,
        unnest(generate_series(
            min(admitted), least(max(discharged), DATE '2024-06-30'), INTERVAL 1 DAY
        ))::DATE AS census_date
    FROM stays
    GROUP BY department_name
)
SELECT calendar.department_name, census_date,
    count(*) FILTER (admitted = census_date) AS admissions,
    count(*) FILTER (discharged = census_date) AS discharges,
    count(*) FILTER (admitted <= census_date AND discharged > census_date) AS census
FROM calendar JOIN stays ON stays.department_name IS NOT DISTINCT FROM calendar.department_name
GROUP BY ALL
