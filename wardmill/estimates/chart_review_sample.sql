-- The twenty encounters with the lowest digests in each substance and year.
-- uses: staged_diagnoses
SELECT substance_type, year,
    (row_number() OVER (
        PARTITION BY substance_type, year ORDER BY sha256(substance_type || ':' || pat_enc_csn_id)
    ))::INTEGER AS draw_no,
    pat_enc_csn_id, count(*) OVER (PARTITION BY substance_type, year) AS population,
    population / least(population, 20) AS sample_weight
FROM (
    SELECT DISTINCT substance_type, year(dx_date) AS year, pat_enc_csn_id
    FROM staged_diagnoses
    WHERE pat_enc_csn_id IS NOT NULL
)
QUALIFY draw_no <= 20
