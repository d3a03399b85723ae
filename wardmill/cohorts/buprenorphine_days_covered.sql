-- The covered days and the longest gap in each patient's first 180 days.
-- uses: covered_days
SELECT pat_id, index_date, count(*) AS covered_days, count(*) / 180 AS covered_share,
    max(gap_after) AS longest_gap, count(*) >= 144 AS adherent
FROM (
    SELECT *,
        ifnull(lead(day) OVER (PARTITION BY pat_id ORDER BY day), index_date + 180) - day - 1
            AS gap_after
    FROM (SELECT *, min(day) OVER (PARTITION BY pat_id) AS index_date FROM covered_days)
    WHERE day < index_date + 180 AND index_date + 179 <= DATE '2024-06-30'
)
GROUP BY ALL
