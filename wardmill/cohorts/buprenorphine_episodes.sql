-- Runs of covered days that no more than 30 uncovered days interrupt.
-- uses: covered_days
SELECT pat_id, episode_no, min(day) AS first_day, max(day) AS last_day, count(*) AS covered_days
FROM (
    SELECT *, 1 + count(*) FILTER (gap > 30) OVER (PARTITION BY pat_id ORDER BY day) AS episode_no
    FROM (
        SELECT *, day - lag(day) OVER (PARTITION BY pat_id ORDER BY day) - 1 AS gap
        FROM covered_days
    )
)
GROUP BY ALL
