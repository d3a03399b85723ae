-- Every day up to 2024-06-30 on which an order supplies a patient with buprenorphine.
-- uses: buprenorphine_orders
SELECT DISTINCT pat_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
FROM (
    SELECT pat_id, ifnull(start_date, order_inst)::DATE AS first_day,
        least(ifnull(end_date::DATE, first_day + 29), discon_time::DATE, DATE '2024-06-30')
            AS last_day
    FROM buprenorphine_orders
)
WHERE pat_id IS NOT NULL AND first_day <= last_day
