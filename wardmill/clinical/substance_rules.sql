-- Each substance's ICD-10 category, and patterns of descriptions that indicate or exclude it.
SELECT *
FROM (
    VALUES
        ('alcohol', 'F10', NULL, NULL),
        ('opioid', 'F11', 'opiate|opioid|methadone|heroin|fentanyl', NULL),
        ('cannabis', 'F12', NULL, NULL),
        ('sedative', 'F13', NULL, NULL),
        ('cocaine', 'F14', NULL, NULL),
        ('other_stimulant', 'F15', NULL, 'methamp'),
        ('methamphetamine', NULL, 'methamp', NULL),
        ('hallucinogen', 'F16', NULL, NULL),
        ('nicotine', 'F17', NULL, NULL),
        ('inhalant', 'F18', NULL, NULL),
        ('other_psychoactive', 'F19', NULL, 'opiate|opioid|methadone|heroin|fentanyl|methamp')
) AS rules (substance_type, category, named_by, excluded_by)
