-- Each patient's months from registry entry to death or 2023-12-31, from their single days.
-- uses: registry_entry_dates, death_dates, covered_days, opioid_overdoses, classified_encounters
WITH latest AS (
    SELECT DISTINCT ON (pat_enc_csn_id) * FROM classified_encounters ORDER BY loaded_at DESC
),
followed AS (
    SELECT pat_id, death_date, unnest(
        generate_series(entry_date, least(death_date, DATE '2023-12-31'), INTERVAL 1 DAY)
    )::DATE AS day
    FROM registry_entry_dates LEFT JOIN death_dates USING (pat_id)
),
happenings AS (
    SELECT pat_id, day, 'covered' AS kind FROM covered_days
    UNION ALL SELECT pat_id, day, 'overdose' FROM opioid_overdoses
    UNION ALL SELECT pat_id, emer_adm_date::DATE, 'emergency' FROM latest
    UNION ALL SELECT pat_id, appt_time::DATE, 'attended' FROM latest
    WHERE department_name = 'START' AND appt_status_nm = 'Completed'
),
months AS (
    SELECT pat_id, date_trunc('month', day)::DATE AS panel_month, max(day) AS final_day,
        count(DISTINCT day) AS followed_days,
        count(*) FILTER (kind = 'covered') AS covered_days,
        count(*) FILTER (kind = 'overdose') AS overdose_days,
        count(*) FILTER (kind = 'emergency') AS emergency_count,
        count(*) FILTER (kind = 'attended') AS attended_count,
        count(*) FILTER (day = death_date) > 0 AS died
    FROM followed LEFT JOIN happenings USING (pat_id, day)
    GROUP BY ALL
),
insured AS (
    SELECT pat_id, contact_date, arg_max(insurance_class, pat_enc_csn_id) AS insurance_class
    FROM latest WHERE contact_date IS NOT NULL GROUP BY ALL
)
SELECT m.* EXCLUDE (final_day, died), insurance_class, died
FROM months AS m ASOF LEFT JOIN insured AS i ON i.pat_id = m.pat_id AND final_day >= contact_date
