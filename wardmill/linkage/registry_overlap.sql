-- Patients and death matches in each combination of registries.
-- uses: registry_entries, death_links
SELECT in_sud, in_hcv, in_hiv, count(*) AS patient_count,
    count(*) FILTER (pat_id IN (SELECT pat_id FROM death_links)) AS death_match_count,
    death_match_count / patient_count AS death_match_share
FROM (
    SELECT pat_id, bool_or(in_sud) AS in_sud, bool_or(in_hcv) AS in_hcv, bool_or(in_hiv) AS in_hiv
    FROM registry_entries
    WHERE pat_id IS NOT NULL
    GROUP BY pat_id
)
GROUP BY in_sud, in_hcv, in_hiv
