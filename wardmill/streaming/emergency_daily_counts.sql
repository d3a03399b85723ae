-- Emergency visits, suspected overdoses and admissions to a ward by day.
-- uses: current_encounters
SELECT emer_adm_date::DATE AS visit_date, count(*) AS visit_count,
    count(*) FILTER (rsn_for_visit_list ILIKE '%overdose%') AS overdose_count,
    count(inp_adm_date) AS hospitalized_count
FROM current_encounters
WHERE emer_adm_date IS NOT NULL
GROUP BY ALL
