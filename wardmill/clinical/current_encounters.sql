-- Each encounter once, in its latest delivered state.
SELECT *
FROM encounters
QUALIFY row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY loaded_at DESC) = 1
