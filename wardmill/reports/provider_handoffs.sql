-- How often a patient's next visit within 30 days after one provider was with another.
-- uses: current_encounters
SELECT src, dst, count(*) AS weight
FROM (
    SELECT lag(visit_prov_id) OVER history AS src, visit_prov_id AS dst,
        contact_date::DATE - lag(contact_date::DATE) OVER history AS days_apart
    FROM current_encounters
    WHERE pat_id IS NOT NULL AND contact_date IS NOT NULL
        AND visit_prov_id IN (SELECT prov_id FROM providers)
    WINDOW history AS (PARTITION BY pat_id ORDER BY contact_date, pat_enc_csn_id)
)
WHERE src <> dst AND days_apart <= 30
GROUP BY ALL
