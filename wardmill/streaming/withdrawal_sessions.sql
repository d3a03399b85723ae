-- Runs of a patient's scores of one measure that are less than eight hours apart.
-- uses: withdrawal_scores
WITH spaced AS (
    SELECT *,
        recorded_time - lag(recorded_time) OVER (
            PARTITION BY pat_id, flo_meas_id ORDER BY recorded_time
        ) AS pause
    FROM withdrawal_scores
    WHERE pat_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause >= INTERVAL 8 HOUR) OVER (
            PARTITION BY pat_id, flo_meas_id ORDER BY recorded_time
        ) AS session_no
    FROM spaced
)
SELECT pat_id, flo_meas_id, min(recorded_time) AS session_start, max(recorded_time) AS session_end,
    count(*) AS score_count, max(score) AS peak_score, min(score) AS low_score
FROM numbered
GROUP BY pat_id, flo_meas_id, session_no
