-- uses: grid, headlines
WITH gaps AS (
    SELECT *, year - row_number() OVER (PARTITION BY source, state ORDER BY year) AS run
    FROM (SELECT DISTINCT unnest(['population', 'births', 'deaths', 'students']) AS source, state, year FROM grid)
    ANTI JOIN headlines USING (source, state, year)
)
SELECT source, state, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS years
FROM gaps
GROUP BY source, state, run
