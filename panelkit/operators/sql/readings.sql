-- How each text that occurs as a label reads: folded, as a state, as a sex and as a date.
-- uses: raw_rows
WITH texts AS (
    SELECT unnest([state, date, sex, age, ethnicity]) AS text FROM raw_rows
    UNION
    SELECT unnest([state, date, sex, ethnicity]) FROM vital_revisions
), forms AS (
    SELECT text,
        lower(regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS folded,
        replace(replace(replace(replace(replace(
            folded, 'wilayah ', ''), 'wp ', ''), 'w.p. ', ''), 'w.p ', ''), 'pulau ', '') AS bare
    FROM texts
)
SELECT text, folded,
    array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(bare, '\p{L}+|\P{L}+')], '') AS state,
    CASE
        WHEN folded IN ('male', 'm', 'lelaki', 'l') THEN 'Male'
        WHEN folded IN ('female', 'f', 'perempuan', 'p') THEN 'Female'
        WHEN folded LIKE '%both%' OR folded LIKE '%total%' THEN 'Both'
        ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(folded, '\p{L}+|\P{L}+')], '')
    END AS sex,
    CASE WHEN regexp_full_match(folded, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND folded NOT LIKE '0000%'
        THEN year(try_cast(folded AS DATE))::INTEGER
    END AS year
FROM forms
WHERE text IS NOT NULL
