-- uses: figures
WITH positive AS (
    SELECT state, year, sex, bool_or(source = 'population') AS is_populated,
        (max(amount) FILTER (source = 'population' AND amount > 0))::DOUBLE AS population,
        (max(amount) FILTER (source = 'births' AND amount > 0))::DOUBLE AS births,
        (max(amount) FILTER (source = 'deaths' AND amount > 0))::DOUBLE AS deaths,
        (max(amount) FILTER (source = 'students' AND amount > 0))::DOUBLE AS students
    FROM figures
    GROUP BY ALL
)
SELECT state, year,
    100 * m.population / f.population AS males_per_100_females,
    100 * m.births / f.births AS boys_per_100_girls_born,
    (m.deaths / m.population) / (f.deaths / f.population) AS death_rate_ratio,
    f.students / m.students AS student_parity
FROM (FROM positive WHERE sex = 'Male') m FULL JOIN (FROM positive WHERE sex = 'Female') f USING (state, year)
WHERE m.is_populated OR f.is_populated
