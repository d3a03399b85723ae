-- Each pair of id and padded record number, and the registries that hold it.
-- uses: registry_entries
SELECT pat_id, printf('%07d', pat_mrn_id) AS mrn,
    bool_or(in_sud) AS in_sud, bool_or(in_hcv) AS in_hcv, bool_or(in_hiv) AS in_hiv
FROM registry_entries
GROUP BY ALL
