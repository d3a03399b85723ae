-- Buprenorphine and naloxone orders within a day of their encounter's emergency admission.
SELECT DISTINCT pat_enc_csn_id, emer_adm_date, order_inst, atc_code,
    floor(epoch(order_inst - emer_adm_date) / 60)::BIGINT AS minutes_to_order
FROM encounters JOIN medications USING (pat_enc_csn_id)
WHERE atc_code IN ('N07BC01', 'N07BC51', 'V03AB15') AND order_status_nm <> 'Canceled'
    AND order_inst BETWEEN emer_adm_date AND emer_adm_date + INTERVAL 24 HOUR
