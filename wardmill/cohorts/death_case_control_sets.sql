-- Each death up to 2023-12-31 with the next four candidates in the ring, from all its candidates.
-- uses: registry_entry_dates, death_dates, covered_days, staged_patients
WITH members AS (
    SELECT pat_id, sex, year(birth_date) // 10 AS decade, entry_date, death_date,
        sha256(pat_id) AS digest
    FROM (
        SELECT DISTINCT ON (pat_id) * FROM staged_patients WHERE birth_date IS NOT NULL
        ORDER BY birth_date DESC, sex DESC
    )
    JOIN registry_entry_dates USING (pat_id) LEFT JOIN death_dates USING (pat_id)
),
sets AS (
    SELECT c.pat_id AS case_id,
        row_number() OVER (PARTITION BY c.pat_id ORDER BY m.digest < c.digest, m.digest)::INTEGER
            - 1 AS member_no,
        m.pat_id, c.death_date AS index_date,
        count(*) OVER (PARTITION BY c.pat_id) - 1 AS candidate_count
    FROM members AS c JOIN members AS m USING (sex, decade)
    WHERE c.death_date BETWEEN c.entry_date AND DATE '2023-12-31'
        AND (m.pat_id = c.pat_id
            OR (m.entry_date <= c.death_date AND ifnull(m.death_date > c.death_date, true)))
)
SELECT *, EXISTS (
    SELECT 1 FROM covered_days AS d
    WHERE d.pat_id = sets.pat_id AND index_date - d.day BETWEEN 1 AND 30
) AS treated
FROM sets
WHERE member_no <= 4
