-- uses: gapless_panels, aliased_figures
WITH panel AS (
    SELECT state, year, sex, population, live_births, deaths FROM gapless_panels WHERE build = 'corrected'
), totals AS (
    SELECT state, year, min(population) AS least_population, least(min(live_births), min(deaths)) AS least_count,
        unnest(['population', 'births', 'deaths']) AS source,
        unnest([sum(population::VARCHAR::DECIMAL(30, 6)), sum(live_births)::BIGINT, sum(deaths)::BIGINT]) AS total
    FROM panel
    GROUP BY state, year
), expected AS (
    SELECT source, state, year, coalesce(sum(amount) FILTER (sex = 'Both'), sum(amount)) AS headline
    FROM aliased_figures
    WHERE sex IN ('Male', 'Female', 'Both')
    GROUP BY ALL
), compared AS (
    SELECT *, abs(total - headline) > 1 AND 100 * abs(total - headline) > abs(headline) AS is_off
    FROM totals LEFT JOIN expected USING (source, state, year)
), audits AS (
    SELECT state, year, [
        if(min(least_population) <= 0, 'no_population', NULL),
        if(bool_or(source = 'births' AND headline IS NULL), 'no_births', NULL),
        if(bool_or(source = 'deaths' AND headline IS NULL), 'no_deaths', NULL),
        if(min(least_count) < 0, 'negative', NULL),
        if(bool_or(source = 'population' AND is_off), 'population_off', NULL),
        if(bool_or(source = 'births' AND is_off), 'births_off', NULL),
        if(bool_or(source = 'deaths' AND is_off), 'deaths_off', NULL)
    ] AS findings
    FROM compared
    GROUP BY state, year
)
SELECT panel.*, [fault FOR fault IN findings IF fault IS NOT NULL] AS faults, len(faults) = 0 AS is_released
FROM panel JOIN audits USING (state, year)
