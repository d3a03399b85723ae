-- Encounters, patients and providers by the provider's specialty and role.
-- uses: current_encounters
WITH roles AS (
    SELECT pat_id, unnest(['visit', 'pcp', 'admission', 'billing']) AS provider_role,
        unnest([visit_prov_id, pcp_prov_id, admission_prov_id, bill_attend_prov_id]) AS prov_id
    FROM current_encounters
),
directory AS (
    SELECT DISTINCT prov_id, lower(trim(item, ' ')) AS listed
    FROM (SELECT prov_id, unnest(string_split(specialty_list, ',')) AS item FROM providers)
    WHERE trim(item, ' ') <> ''
)
SELECT ifnull(listed, 'unknown') AS specialty, provider_role, count(*) AS encounter_count,
    count(DISTINCT pat_id) AS patient_count, count(DISTINCT prov_id) AS provider_count
FROM roles LEFT JOIN directory USING (prov_id)
WHERE prov_id IS NOT NULL
GROUP BY ALL
