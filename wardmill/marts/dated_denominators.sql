-- The denominators with the year of every date text that is a real date.
-- uses: clinic_denominators
SELECT *,
    if(
        regexp_full_match(contact_date, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}'),
        nullif(year(try_strptime(replace(contact_date, '/', '-'), '%Y-%m-%d')), 0),
        NULL
    ) AS contact_year
FROM clinic_denominators
