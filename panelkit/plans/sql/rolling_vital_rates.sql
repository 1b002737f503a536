-- uses: vital_years
WITH full_years AS (
    FROM vital_years WHERE population > 0 AND births IS NOT NULL AND deaths IS NOT NULL
), spans AS (
    SELECT a.state, a.year, b.year >= a.year - 4 AS is_recent, b.population, b.births, b.deaths
    FROM full_years a JOIN full_years b ON b.state = a.state AND b.year <= a.year
)
SELECT state, year, (count(*) FILTER (is_recent))::INTEGER AS years_used,
    (sum(births) FILTER (is_recent))::DOUBLE / (sum(population) FILTER (is_recent))::DOUBLE AS birth_rate_5y,
    (sum(deaths) FILTER (is_recent))::DOUBLE / (sum(population) FILTER (is_recent))::DOUBLE AS death_rate_5y,
    sum(births - deaths)::DOUBLE AS cumulative_increase
FROM spans
GROUP BY ALL
