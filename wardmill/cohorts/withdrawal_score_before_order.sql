-- Each buprenorphine order with the latest opioid withdrawal score of the twelve hours up to it.
-- uses: buprenorphine_orders, withdrawal_scores
SELECT DISTINCT ON (o.pat_id, order_inst) o.pat_id, order_inst, score, recorded_time AS score_time,
    floor(epoch(order_inst - recorded_time) / 60)::BIGINT AS minutes_before
FROM buprenorphine_orders AS o
LEFT JOIN withdrawal_scores AS s
    ON s.pat_id = o.pat_id AND flo_meas_id = 907040
    AND recorded_time BETWEEN order_inst - INTERVAL 12 HOUR AND order_inst
WHERE o.pat_id IS NOT NULL AND order_inst IS NOT NULL
ORDER BY recorded_time DESC, score DESC
