-- The five commonest coded reasons of each specialty and year.
-- uses: current_encounters
WITH named AS (
    SELECT department_specialty, year(contact_date) AS year, pat_enc_csn_id,
        upper(trim(item, ' ')) AS reason,
        count(DISTINCT pat_enc_csn_id) OVER (PARTITION BY department_specialty, year) AS with_reason
    FROM (SELECT *, unnest(string_split(rsn_for_visit_list, ',')) AS item FROM current_encounters)
    WHERE trim(item, ' ') <> ''
),
counted AS (
    SELECT department_specialty, year, reason, with_reason,
        count(DISTINCT pat_enc_csn_id) AS encounter_count
    FROM named
    GROUP BY ALL
)
SELECT department_specialty, year,
    (row_number() OVER (
        PARTITION BY department_specialty, year ORDER BY encounter_count DESC, reason
    ))::INTEGER AS reason_rank,
    reason, encounter_count, encounter_count / with_reason AS encounter_share
FROM counted
QUALIFY reason_rank <= 5
