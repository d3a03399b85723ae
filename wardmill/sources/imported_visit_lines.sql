-- The typed cells of each line of the visit files, or the reason for rejecting it.
WITH split AS (
    SELECT file_name, line_no, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS cells
    FROM visit_file_lines
),
placed AS (
    SELECT line.*, len(header.cells) AS width,
        [list_position(header.cells, name) FOR name IN [
            'PAT_ID', 'PAT_ENC_CSN_ID', 'CONTACT_DATE', 'DEPARTMENT_NAME',
            'HISPANIC_FLAG', 'AFRICAN_AMERICAN_FLAG', 'WHITE_FLAG', 'OTHER_FLAG'
        ]] AS places
    FROM split AS line
    LEFT JOIN split AS header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1 AND line.cells <> ['']
),
picked AS (
    SELECT *, [if(cells[p] IN ('', 'NA', 'N/A', 'NULL'), NULL, cells[p]) FOR p IN places] AS found
    FROM placed
),
judged AS (
    SELECT *,
        CASE
            WHEN list_count(places) < 8 THEN 'bad_header'
            WHEN len(cells) <> width THEN 'bad_width'
            WHEN found[2] IS NULL OR NOT list_bool_and(
                [regexp_full_match(found[i], '-?[0-9]{1,18}') FOR i IN [2, 5, 6, 7, 8]]
            ) THEN 'bad_integer'
        END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN found END AS kept
    FROM picked
)
SELECT file_name, line_no, kept[1] AS pat_id, kept[2]::BIGINT AS pat_enc_csn_id,
    kept[3] AS contact_date, kept[4] AS department_name, kept[5]::BIGINT AS hispanic_flag,
    kept[6]::BIGINT AS african_american_flag, kept[7]::BIGINT AS white_flag,
    kept[8]::BIGINT AS other_flag, reject_reason
FROM judged
