-- Opioid overdoses by year, and the orders within 30 days after them.
-- uses: opioid_overdoses, staged_medication_orders
SELECT year(day) AS year, count(*) AS overdose_count, count(DISTINCT pat_id) AS patient_count,
    count(*) FILTER (naloxone > 0) AS with_naloxone,
    count(*) FILTER (buprenorphine > 0) AS with_buprenorphine,
    count(*) FILTER (naloxone + buprenorphine = 0) AS with_neither
FROM (
    SELECT o.pat_id, day, count(*) FILTER (atc_code = 'V03AB15') AS naloxone,
        count(*) FILTER (atc_code IN ('N07BC01', 'N07BC51')) AS buprenorphine
    FROM opioid_overdoses AS o
    LEFT JOIN staged_medication_orders AS m
        ON m.pat_id = o.pat_id AND order_inst::DATE BETWEEN day AND day + 30
    GROUP BY ALL
)
GROUP BY ALL
