-- Each patient's days with a code for poisoning by opioids.
-- uses: code_mentions
SELECT DISTINCT pat_id, contact_date::DATE AS day
FROM code_mentions
WHERE pat_id IS NOT NULL AND contact_date IS NOT NULL AND regexp_matches(code, '^T40\.[012346]')
