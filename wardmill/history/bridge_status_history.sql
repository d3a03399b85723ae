-- One row per patient and run of successive copies with the same state.
WITH copies AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS copy_no,
        lead(loaded_at) OVER (ORDER BY loaded_at) AS next_copy
    FROM (SELECT DISTINCT loaded_at FROM bridge_snapshots)
),
states AS (
    SELECT DISTINCT ON (pat_id, loaded_at) *
    FROM bridge_snapshots JOIN copies USING (loaded_at)
    WHERE pat_id IS NOT NULL
    ORDER BY enroll_start_dt DESC NULLS LAST, enroll_status_name DESC NULLS LAST,
        enroll_end_dt DESC NULLS LAST
),
runs AS (
    SELECT *,
        copy_no - row_number() OVER (
            PARTITION BY pat_id, enroll_status_name, enroll_start_dt, enroll_end_dt ORDER BY copy_no
        ) AS run
    FROM states
)
SELECT pat_id, row_number() OVER (PARTITION BY pat_id ORDER BY min(loaded_at)) AS version,
    enroll_status_name, enroll_start_dt, enroll_end_dt, min(loaded_at) AS valid_from,
    last(next_copy ORDER BY loaded_at) AS valid_to, valid_to IS NULL AS is_current
FROM runs
GROUP BY pat_id, enroll_status_name, enroll_start_dt, enroll_end_dt, run
