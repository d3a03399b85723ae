-- Each patient's last known bridge enrollment.
SELECT DISTINCT ON (pat_id) pat_id, enroll_status_name, enroll_start_dt, enroll_end_dt,
    min(loaded_at) OVER (PARTITION BY pat_id) AS first_seen, loaded_at AS last_seen
FROM bridge_snapshots
WHERE pat_id IS NOT NULL
ORDER BY loaded_at DESC, enroll_start_dt DESC NULLS LAST, enroll_status_name DESC NULLS LAST,
    enroll_end_dt DESC NULLS LAST
