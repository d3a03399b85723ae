-- The classification rules as patterns that must match a whole text. The lowest rank wins.
SELECT *
FROM (
    VALUES
        ('raceth', 1, 'ethnic_group_nm', 'Hispanic, Latino or Spanish ethnicity', 'hispanic'),
        ('raceth', 2, 'patient_race', '.*black.*', 'nh black'),
        ('raceth', 3, 'patient_race', 'asian.*|.*(indian|hawaiian|other).*', 'nh other'),
        ('raceth', 4, 'patient_race', '.*caucasian.*', 'nh white'),
        ('language_primary', 1, 'language_nm', 'English', 'english'),
        ('language_primary', 2, 'language_nm', 'Spanish', 'spanish'),
        ('language_primary', 3, 'language_nm', 'American Sign Language|Deaf \(none ASL\)',
            'american sign language'),
        ('language_primary', 4, 'language_nm', 'Unknown', 'unknown'),
        ('language_primary', 5, 'language_nm', '.*', 'other'),
        ('relationship_status', 1, 'marital_status_nm',
            'Divorced|Legally Separated|Single|Windowed', 'single'),
        ('relationship_status', 2, 'marital_status_nm',
            'Common Law|Life Partner|Married|Significant Other', 'in a relationship'),
        ('relationship_status', 3, 'marital_status_nm', 'Other', 'other'),
        ('insurance_class', 1, 'product_type_nm', 'COMMERCIAL|NON-CONTRACTED COMMERCIAL',
            'commercial'),
        ('insurance_class', 2, 'product_type_nm', 'MEDICARE|MANAGED MEDICARE', 'medicare'),
        ('insurance_class', 3, 'product_type_nm', 'MEDICAID|MANAGED MEDICAID', 'medicaid'),
        ('insurance_class', 4, 'product_type_nm', 'CHARITY', 'hospital-based medical assistance'),
        ('insurance_class', 5, 'product_type_nm', 'GRANTS', 'grants'),
        ('insurance_class', 6, 'product_type_nm', 'GOVERNMENT OTHER', 'other'),
        ('insurance_class', 7, 'product_type_nm', 'LIABILITY|WORKER''S COMP', 'liability'),
        ('insurance_class', 8, 'product_type_nm', 'COUNTY INMATE', 'inmate'),
        ('insurance_class', 9, 'payor_name', '.*(jail|inmate).*', 'inmate'),
        ('insurance_class', 10, 'product_type_nm', '.*self.*', 'self-pay')
) AS rules (rule_set, rank, reads, pattern, label)
UNION ALL
SELECT 'pcmh_parent', rank, 'department_name', '.*' || clinic || '.*',
    if(clinic = 'orla m venn', 'orla venn', clinic)
FROM unnest([
    'diamond hill', 'family health', 'legacy health', 'magnolia', 'northeast', 'northwest',
    'polytechnic', 'south campus', 'southeast', 'stop six', 'true worth', 'orla m venn', 'watauga'
]) WITH ORDINALITY AS clinics (clinic, rank)
