-- One row per listed patient that sums up every registry table.
-- uses: current_encounters, staged_diagnoses, buprenorphine_orders
SELECT p.pat_id,
    count(pat_enc_csn_id) AS encounter_count,
    count(emer_adm_date) AS emergency_count,
    min(contact_date)::DATE AS first_contact,
    max(contact_date)::DATE AS last_contact,
    ifnull(sum(tot_chgs), 0)::DECIMAL(28, 2) AS total_charges,
    (SELECT count(DISTINCT substance_type) FROM staged_diagnoses WHERE pat_id = p.pat_id)
        AS substance_count,
    (SELECT max(order_inst) FROM buprenorphine_orders WHERE pat_id = p.pat_id) AS last_bup_order,
    (SELECT max(recorded_time) FROM flowsheets WHERE pat_id = p.pat_id) AS last_charted,
    EXISTS (SELECT 1 FROM bridge_enrollment WHERE pat_id = p.pat_id) AS in_bridge
FROM (SELECT DISTINCT pat_id FROM patients WHERE pat_id IS NOT NULL) AS p
LEFT JOIN current_encounters AS e ON e.pat_id = p.pat_id
GROUP BY p.pat_id
