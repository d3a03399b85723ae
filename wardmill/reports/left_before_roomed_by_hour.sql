-- Arrivals, departures unseen and waits by department, weekday and hour.
-- uses: current_encounters
SELECT department_name, dayname(adt_arrival_time) AS day_of_week,
    hour(adt_arrival_time)::INTEGER AS arrival_hour, count(*) AS arrival_count,
    count(*) - count(hosp_admsn_time) AS left_count, left_count / arrival_count AS left_share,
    avg(epoch(hosp_admsn_time - adt_arrival_time) / 60)
        FILTER (hosp_admsn_time >= adt_arrival_time) AS mean_wait_mins
FROM current_encounters
WHERE adt_arrival_time IS NOT NULL
GROUP BY department_name, day_of_week, arrival_hour
