-- The course of the readings of each encounter and measure.
-- uses: withdrawal_readings
SELECT pat_enc_csn_id, flo_meas_id, count(*) AS reading_count,
    first(score ORDER BY recorded_time) AS first_score,
    last(score ORDER BY recorded_time) AS last_score,
    max(score) AS peak_score,
    first(recorded_time ORDER BY score DESC, recorded_time) AS peak_time,
    greatest(max(score - previous_score), 0) AS largest_rise,
    if(
        count(*) = 1,
        max(score),
        sum(previous_score * epoch(recorded_time - previous_time))
            / epoch(max(recorded_time) - min(recorded_time))
    ) AS weighted_mean
FROM withdrawal_readings
GROUP BY ALL
