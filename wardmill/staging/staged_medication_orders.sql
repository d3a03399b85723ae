-- Orders that have a status and were not canceled.
SELECT * EXCLUDE (loaded_at) REPLACE (start_date::DATE AS start_date, end_date::DATE AS end_date)
FROM medications
WHERE order_status_nm <> 'Canceled'
