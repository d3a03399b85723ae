-- Readings at least 5 above the one before them, if that is at most twelve hours earlier.
-- uses: withdrawal_readings
SELECT *
FROM withdrawal_readings
WHERE score - previous_score >= 5 AND recorded_time <= previous_time + INTERVAL 12 HOUR
