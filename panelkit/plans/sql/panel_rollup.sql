-- uses: vital_years
SELECT ['state_year', 'state', 'year', 'all'][grouping(state, year) + 1] AS level, state, year,
    count(*) AS state_years, sum(v.population)::DOUBLE AS population, sum(v.births)::DOUBLE AS live_births,
    sum(v.deaths)::DOUBLE AS deaths,
    sum(v.births)::DOUBLE / sum(v.population)::DOUBLE AS birth_rate,
    sum(v.deaths)::DOUBLE / sum(v.population)::DOUBLE AS death_rate,
    sum(v.births - v.deaths)::DOUBLE AS natural_increase
FROM vital_years v SEMI JOIN target_states USING (state)
WHERE year BETWEEN 2000 AND 2019 AND v.population > 0 AND v.births IS NOT NULL AND v.deaths IS NOT NULL
GROUP BY CUBE (state, year)
HAVING count(*) > 0
