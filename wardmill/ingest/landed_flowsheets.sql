-- The scores that a backfill of 2024-06-30 lands.
SELECT * REPLACE (DATE '2024-06-30' AS loaded_at), year(recorded_time) AS year
FROM flowsheets
WHERE flo_meas_id IN (25822, 907040, 398011) AND year(recorded_time) BETWEEN 2012 AND 2024
