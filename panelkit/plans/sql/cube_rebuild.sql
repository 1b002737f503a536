-- uses: cell_rows
SELECT state, year, coalesce(sex, 'Both') AS sex, coalesce(age, 'overall') AS age,
    coalesce(ethnicity, 'overall') AS ethnicity, population, detail_rows
FROM (
    SELECT state, year, sex, age, ethnicity, coalesce(sum(value), 0)::DOUBLE AS population, count(*) AS detail_rows
    FROM cell_rows
    WHERE source = 'population' AND sex IN ('Male', 'Female') AND age <> 'overall' AND ethnicity <> 'overall'
    GROUP BY state, year, CUBE (sex, age, ethnicity)
)
