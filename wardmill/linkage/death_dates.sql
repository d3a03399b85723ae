-- Each patient's earliest linked date of death that is a real date.
-- uses: death_links
SELECT pat_id, min(try_strptime(ndi_death_date, '%Y/%m/%d'))::DATE AS death_date
FROM death_links
WHERE pat_id IS NOT NULL
    AND regexp_full_match(ndi_death_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
    AND ndi_death_date NOT LIKE '0000%'
GROUP BY pat_id
HAVING death_date IS NOT NULL
