-- Every patient id with all that it reaches through shared record numbers.
-- uses: registry_entries
WITH RECURSIVE pairs AS (
    SELECT DISTINCT pat_id, pat_mrn_id FROM registry_entries WHERE pat_id IS NOT NULL
),
reached AS (
    SELECT pat_id, pat_id AS other FROM pairs
    UNION
    SELECT reached.pat_id, b.pat_id
    FROM reached
    JOIN pairs AS a ON a.pat_id = reached.other
    JOIN pairs AS b ON b.pat_mrn_id = a.pat_mrn_id
)
SELECT reached.pat_id, min(other) AS person_id,
    count(DISTINCT other) AS id_count, count(DISTINCT pat_mrn_id) AS mrn_count
FROM reached JOIN pairs ON pairs.pat_id = other
GROUP BY reached.pat_id
