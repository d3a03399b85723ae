-- The bridge list as a run of 2024-06-30 lands it.
SELECT * REPLACE (DATE '2024-06-30' AS loaded_at) FROM bridge_enrollment
