-- Dated rows by table and year, and those delivered within some days of the event.
SELECT table_name, year(happened) AS year, count(*) AS row_count,
    count(*) FILTER (lag <= 7) AS within_7d, count(*) FILTER (lag <= 30) AS within_30d,
    count(*) FILTER (lag <= 90) AS within_90d, count(*) FILTER (lag <= 365) AS within_365d,
    max(lag) AS longest_lag_days
FROM (
    SELECT *, loaded_at - happened::DATE AS lag
    FROM (
        SELECT 'encounters', contact_date, loaded_at FROM encounters
        UNION ALL SELECT 'diagnoses', contact_date, loaded_at FROM diagnoses
        UNION ALL SELECT 'flowsheets', recorded_time, loaded_at FROM flowsheets
        UNION ALL
        SELECT 'medications', if(start_date < order_inst, start_date, order_inst), loaded_at
        FROM medications
    ) AS stacked (table_name, happened, loaded_at)
)
WHERE happened IS NOT NULL
GROUP BY ALL
