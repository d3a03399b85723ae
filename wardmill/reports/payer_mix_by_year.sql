-- Encounters, patients and charges by year and insurance class.
-- uses: classified_encounters
SELECT year, insurance_class, count(*) AS encounter_count, count(DISTINCT pat_id) AS patient_count,
    ifnull(sum(tot_chgs), 0)::DECIMAL(28, 2) AS total_charges,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS encounter_share
FROM (SELECT DISTINCT ON (pat_enc_csn_id) * FROM classified_encounters ORDER BY loaded_at DESC)
GROUP BY year, insurance_class
