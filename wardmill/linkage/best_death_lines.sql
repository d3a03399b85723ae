-- The best presumed match of each record number.
SELECT DISTINCT ON (pat_mrn_id) *
FROM death_manifest
WHERE ndi_status_code = 1
ORDER BY ndi_prob_score DESC NULLS LAST, line_no
