-- Nulls, blanks and distinct values of every encounter column by year.
SELECT year, column_name, count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count,
    null_count / row_count AS null_share
FROM (SELECT year(contact_date) AS year, COLUMNS(*)::VARCHAR FROM encounters)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year))))
GROUP BY year, column_name
