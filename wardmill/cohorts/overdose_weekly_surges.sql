-- Each week with overdoses that ended by 2024-06-30, against the 26 weeks that end two earlier.
-- There is no baseline while one of those weeks lies before that of the first diagnosis.
-- uses: opioid_overdoses
WITH weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, count(*) AS overdose_count
    FROM opioid_overdoses
    GROUP BY ALL
),
observed AS (SELECT date_trunc('week', min(contact_date))::DATE AS first_week FROM diagnoses)
SELECT w.week_start, w.overdose_count,
    if(bool_and(w.week_start - 7 * weeks_back >= first_week),
        avg(ifnull(b.overdose_count, 0)), NULL) AS baseline_mean,
    (w.overdose_count - baseline_mean) / greatest(stddev_samp(ifnull(b.overdose_count, 0)), 1)
        AS excess,
    ifnull(excess >= 3, false) AS is_surge
FROM (SELECT *, unnest(range(2, 28))::INTEGER AS weeks_back FROM weeks, observed) AS w
LEFT JOIN weeks AS b ON b.week_start = w.week_start - 7 * weeks_back
WHERE w.week_start + 6 <= DATE '2024-06-30'
GROUP BY w.week_start, w.overdose_count
