-- The visits that open a 30-day period, found one after another, with their returns.
-- uses: emergency_visits
WITH RECURSIVE numbered AS (
    SELECT pat_enc_csn_id, pat_id, emer_adm_date, emer_adm_date::DATE AS day,
        row_number() OVER (PARTITION BY pat_id ORDER BY emer_adm_date, pat_enc_csn_id) AS place,
        count(*) OVER (
            PARTITION BY pat_id ORDER BY day
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 30 DAY FOLLOWING
        ) AS last_place_within
    FROM emergency_visits
),
chosen AS (
    SELECT *, 1::BIGINT AS index_no FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, index_no + 1
    FROM chosen AS c
    JOIN numbered AS n ON n.pat_id = c.pat_id AND n.place = c.last_place_within + 1
)
SELECT pat_enc_csn_id, pat_id, emer_adm_date, index_no, last_place_within - place AS return_count
FROM chosen
