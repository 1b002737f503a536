-- The source rows that have a state, a year and a sex.
-- uses: source_rows
SELECT source, state, district, year, sex, age, ethnicity, value
FROM source_rows
WHERE state IS NOT NULL AND year IS NOT NULL AND sex IS NOT NULL
