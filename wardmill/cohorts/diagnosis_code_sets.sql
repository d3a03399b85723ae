-- Sets of two to four ICD-10 categories that three patients and 1% of all patients have.
-- uses: code_mentions
WITH RECURSIVE held AS (
    SELECT *, count(DISTINCT pat_id) OVER () AS total,
        count(*) OVER (PARTITION BY category) AS holders
    FROM (SELECT DISTINCT pat_id, code[1:3] AS category FROM code_mentions WHERE pat_id IS NOT NULL)
    QUALIFY holders >= 3 AND holders * 100 >= total
),
sets AS (
    SELECT pat_id, total, category AS categories, category AS highest, 1 AS set_size,
        holders / total AS chance
    FROM held
    UNION ALL
    SELECT s.pat_id, s.total, categories || ',' || category, category, set_size + 1,
        chance * holders / s.total
    FROM sets AS s JOIN held AS h ON h.pat_id = s.pat_id AND category > highest
    WHERE set_size < 4
)
SELECT categories, set_size, count(*) AS patient_count, count(*) / total AS support,
    support / min(chance) AS lift
FROM sets
WHERE set_size > 1
GROUP BY categories, set_size, total
HAVING count(*) >= 3 AND count(*) * 100 >= total
