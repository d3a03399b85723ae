-- The best match of each record number, given to every patient id that has the number.
-- uses: best_death_lines, registry_entries
SELECT DISTINCT pat_id,
    if(
        list_has_any(
            [ndi_year_death_full, ndi_month_death, ndi_day_death], ['', 'NA', 'N/A', 'NULL']
        ),
        NULL,
        ndi_year_death_full || '/' || ndi_month_death || '/' || ndi_day_death
    ) AS ndi_death_date,
    CASE
        WHEN ifnull(ndi_exact_match, '') IN ('', 'NA', 'N/A', 'NULL') THEN 'N'
        WHEN ndi_exact_match = '*' THEN 'Y'
        ELSE ndi_exact_match
    END AS ndi_exact_match,
    ndi_prob_score
FROM best_death_lines JOIN registry_entries USING (pat_mrn_id)
