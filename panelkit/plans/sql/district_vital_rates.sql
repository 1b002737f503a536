-- uses: overall_rows
WITH amounts AS (
    SELECT source, state, year, district, coalesce(sum(value) FILTER (sex = 'Both'), sum(value))::DOUBLE AS amount
    FROM overall_rows
    WHERE district <> '' AND sex IN ('Male', 'Female', 'Both')
    GROUP BY ALL
)
SELECT state, year, district,
    max(amount) FILTER (source = 'population') AS population,
    max(amount) FILTER (source = 'births') AS live_births,
    max(amount) FILTER (source = 'deaths') AS deaths,
    CASE WHEN population > 0 THEN live_births / population END AS birth_rate,
    CASE WHEN population > 0 THEN deaths / population END AS death_rate,
    live_births - deaths AS natural_increase
FROM amounts
GROUP BY state, year, district
