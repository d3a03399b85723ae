-- The ids and record numbers of all three registries.
SELECT pat_id, pat_mrn_id, true AS in_sud, false AS in_hcv, false AS in_hiv FROM patients
UNION ALL
SELECT pat_id, pat_mrn_id, false, registry = 'hcv', registry = 'hiv' FROM id_registry
