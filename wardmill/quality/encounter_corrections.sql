-- By column, the later states of an encounter that filled, cleared or changed it.
WITH cells AS (
    SELECT *, lag(value) OVER states AS earlier, row_number() OVER states AS state_no
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM encounters)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (pat_enc_csn_id, loaded_at)))
    )
    WINDOW states AS (PARTITION BY pat_enc_csn_id, column_name ORDER BY loaded_at)
)
SELECT column_name, count(*) AS correction_count,
    count(value) FILTER (earlier IS NULL) AS filled,
    count(earlier) FILTER (value IS NULL) AS cleared,
    count(*) FILTER (value <> earlier) AS changed
FROM cells
WHERE state_no > 1
GROUP BY ALL
