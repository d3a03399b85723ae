-- The remote part of face-to-face care by month and specialty.
-- uses: classified_encounters
SELECT date_trunc('month', contact_date)::DATE AS contact_month, department_specialty,
    count(*) AS encounter_count, count(face_to_face_flag) AS face_to_face_count,
    count(telehealth_flag) AS telehealth_count,
    telehealth_count / nullif(face_to_face_count, 0) AS telehealth_share
FROM (SELECT DISTINCT ON (pat_enc_csn_id) * FROM classified_encounters ORDER BY loaded_at DESC)
WHERE contact_date IS NOT NULL
GROUP BY contact_month, department_specialty
