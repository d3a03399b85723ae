-- The emergency visits and buprenorphine orders before each treatment appointment.
-- uses: current_encounters, buprenorphine_orders
WITH happenings AS (
    SELECT pat_id, emer_adm_date AS happened, true AS is_visit FROM current_encounters
    WHERE emer_adm_date IS NOT NULL
    UNION ALL
    SELECT DISTINCT pat_id, order_inst, false FROM buprenorphine_orders
)
SELECT pat_enc_csn_id, a.pat_id, appt_time,
    count(*) FILTER (is_visit AND happened >= appt_time - INTERVAL 30 DAY) AS visits_30d,
    count(*) FILTER (is_visit AND happened >= appt_time - INTERVAL 365 DAY) AS visits_365d,
    count(*) FILTER (is_visit) AS visits_ever,
    count(*) FILTER (NOT is_visit AND happened >= appt_time - INTERVAL 30 DAY) AS orders_30d,
    count(*) FILTER (NOT is_visit AND happened >= appt_time - INTERVAL 365 DAY) AS orders_365d,
    count(*) FILTER (NOT is_visit) AS orders_ever
FROM current_encounters AS a
LEFT JOIN happenings AS h ON h.pat_id = a.pat_id AND happened < appt_time
WHERE department_name = 'START' AND a.pat_id IS NOT NULL AND appt_time IS NOT NULL
GROUP BY ALL
