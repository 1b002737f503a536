-- uses: cell_rows
WITH bands AS (
    SELECT state, year, sex, value,
        try_cast(regexp_extract(age, '^[0-9]+') AS INTEGER) AS low,
        coalesce(try_cast(regexp_extract(age, '[0-9]+$') AS INTEGER), 1000) AS high
    FROM cell_rows
    WHERE source = 'population' AND sex IN ('Male', 'Female', 'Both') AND ethnicity = 'overall'
        AND value IS NOT NULL AND regexp_full_match(age, '[0-9]{1,3}(-[0-9]{1,3}|\+)')
)
SELECT state, year, sex,
    (sum(value) FILTER (high <= 14))::DOUBLE AS children,
    (sum(value) FILTER (low >= 15 AND high <= 64))::DOUBLE AS working_age,
    (sum(value) FILTER (low >= 65))::DOUBLE AS seniors,
    CASE WHEN working_age > 0 THEN 100 * (children + seniors) / working_age END AS dependency_ratio
FROM bands
WHERE low <= high
GROUP BY state, year, sex
HAVING coalesce(children, working_age, seniors) IS NOT NULL
