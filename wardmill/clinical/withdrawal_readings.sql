-- The highest score of each encounter, measure and time, with the reading before it.
-- uses: withdrawal_scores
SELECT pat_enc_csn_id, flo_meas_id, recorded_time, max(score) AS score,
    lag(max(score)) OVER series AS previous_score,
    lag(recorded_time) OVER series AS previous_time
FROM withdrawal_scores
WHERE pat_enc_csn_id IS NOT NULL
GROUP BY pat_enc_csn_id, flo_meas_id, recorded_time
WINDOW series AS (PARTITION BY pat_enc_csn_id, flo_meas_id ORDER BY recorded_time)
