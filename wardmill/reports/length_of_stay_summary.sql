-- Length of stay by department and year of admission, with exact percentiles.
-- uses: classified_encounters
SELECT department_name, year(hosp_admsn_time) AS year, count(*) AS stay_count,
    sum(hosp_los_days)::BIGINT AS total_nights, avg(hosp_los_mins) AS mean_mins,
    list_sort(list(hosp_los_mins))[(count(*) + 1) // 2] AS median_mins,
    list_sort(list(hosp_los_mins))[(count(*) * 9 + 9) // 10] AS p90_mins,
    max(hosp_los_mins) AS max_mins
FROM (SELECT DISTINCT ON (pat_enc_csn_id) * FROM classified_encounters ORDER BY loaded_at DESC)
WHERE hosp_disch_time >= hosp_admsn_time
GROUP BY department_name, year(hosp_admsn_time)
