-- Appointments that follow both an emergency visit and a buprenorphine order.
-- uses: treatment_mart_editions
SELECT * EXCLUDE (edition) FROM treatment_mart_editions WHERE edition = 'standard'
