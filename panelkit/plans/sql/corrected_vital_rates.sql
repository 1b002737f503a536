-- uses: aliased_figures
WITH aliased_headlines AS (
    SELECT source, state, year, coalesce(sum(amount) FILTER (sex = 'Both'), sum(amount)) AS headline
    FROM aliased_figures
    WHERE sex IN ('Male', 'Female', 'Both')
    GROUP BY ALL
)
SELECT state, year,
    (max(headline) FILTER (source = 'population'))::DOUBLE AS population,
    (max(headline) FILTER (source = 'births'))::DOUBLE AS live_births,
    (max(headline) FILTER (source = 'deaths'))::DOUBLE AS deaths,
    CASE WHEN population > 0 THEN live_births / population END AS birth_rate,
    CASE WHEN population > 0 THEN deaths / population END AS death_rate,
    live_births - deaths AS natural_increase
FROM aliased_headlines
GROUP BY state, year
HAVING population IS NOT NULL
