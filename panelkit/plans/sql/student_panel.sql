-- uses: grid_sums
SELECT *,
    CASE WHEN population > 0 THEN live_births / population * 1000 END AS births_per_1000,
    CASE WHEN population > 0 THEN deaths / population * 1000 END AS deaths_per_1000
FROM (
    SELECT state, year, sex, population::DOUBLE AS population,
        trunc(coalesce(births, 0))::BIGINT AS live_births,
        trunc(coalesce(deaths, 0))::BIGINT AS deaths,
        trunc(coalesce(students, 0))::BIGINT AS students
    FROM grid_sums
    WHERE population IS NOT NULL
)
