-- Orders for buprenorphine that have a status and were not canceled.
SELECT *
FROM medications
WHERE atc_code IN ('N07BC01', 'N07BC51') AND order_status_nm <> 'Canceled'
