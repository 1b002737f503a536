-- uses: cell_rows
WITH valued AS (
    FROM cell_rows WHERE value IS NOT NULL AND sex IN ('Male', 'Female', 'Both')
), checks AS (
    SELECT 'sex' AS dimension, sex = 'Both' AS is_total, * REPLACE ('Both' AS sex) FROM valued
    UNION ALL
    SELECT 'ethnicity', ethnicity = 'overall', * REPLACE ('overall' AS ethnicity) FROM valued
    UNION ALL
    SELECT 'age', age = 'overall', * REPLACE ('overall' AS age) FROM valued WHERE source = 'population'
)
SELECT source, dimension, state, year, sex, age, ethnicity,
    (sum(value) FILTER (is_total))::DOUBLE AS total, (sum(value) FILTER (NOT is_total))::DOUBLE AS members_sum
FROM checks
GROUP BY source, dimension, state, year, sex, age, ethnicity
HAVING abs(sum(value) FILTER (is_total) - sum(value) FILTER (NOT is_total)) * 20
    > if(source = 'population', count(*), 0)
