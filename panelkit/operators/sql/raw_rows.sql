-- The rows of the four sources as spelled, each value as the decimal it prints as.
SELECT * REPLACE (CASE WHEN isfinite(value) THEN value::VARCHAR::DECIMAL(30, 6) END AS value)
FROM (
    SELECT 'population' AS source, state, district, date, NULL::INTEGER AS year, sex, age, ethnicity,
        population AS value
    FROM population_cube
    UNION ALL
    SELECT 'births', state, district, date, NULL, sex, 'overall', ethnicity, abs FROM birth_cube
    UNION ALL
    SELECT 'deaths', state, district, date, NULL, sex, 'overall', ethnicity, abs FROM death_cube
    UNION ALL
    SELECT 'students', state, NULL, NULL, year, sex, 'overall', 'overall', number_of_students
    FROM student_counts
)
