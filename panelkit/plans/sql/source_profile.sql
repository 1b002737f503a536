-- uses: raw_rows
WITH catalogue AS (
    SELECT 'population' AS source,
        unnest(['state', 'date', 'sex', 'age', 'ethnicity', 'population', 'district']) AS column_name
    UNION ALL SELECT 'births', unnest(['state', 'date', 'sex', 'ethnicity', 'abs', 'district'])
    UNION ALL SELECT 'deaths', unnest(['state', 'date', 'sex', 'ethnicity', 'abs', 'district'])
    UNION ALL SELECT 'students', unnest(['year', 'sex', 'state', 'number_of_students'])
), entries AS (
    SELECT c.*, r.source AS present,
        column_name IN ('year', 'population', 'abs', 'number_of_students') AS is_number,
        CASE column_name WHEN 'state' THEN state WHEN 'date' THEN date WHEN 'sex' THEN sex WHEN 'age' THEN age
            WHEN 'ethnicity' THEN ethnicity WHEN 'district' THEN district
        END AS text,
        CASE WHEN column_name = 'year' THEN year WHEN is_number THEN value END AS number
    FROM catalogue c LEFT JOIN raw_rows r ON r.source = c.source
)
SELECT source, column_name, count(present) AS row_count,
    count(present) - count(text) - count(number) AS null_count,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
    CASE WHEN is_number THEN count(*) FILTER (number = 0) END AS zero_count,
    max(length(text))::INTEGER AS max_length
FROM entries
GROUP BY source, column_name, is_number
