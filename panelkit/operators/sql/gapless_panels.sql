-- The gapless panel of each build.
-- uses: grid, plain_sums, true_figures, portions
WITH parts AS (
    SELECT unnest(['unsplit', 'one_run', 'staged']) AS build, * FROM plain_sums
    UNION ALL FROM true_figures
    UNION ALL
    SELECT build, source, state, year, sex, portion
    FROM portions p
    WHERE build IN ('one_run', 'staged') OR build IN ('corrected', 'deduplicated') AND NOT EXISTS (
        FROM true_figures f
        WHERE f.build = p.build AND f.source = p.source AND f.state = p.state AND f.year = p.year
            AND f.sex IN ('Male', 'Female')
    )
), counts AS (
    SELECT build, state, year, sex,
        coalesce(sum(amount) FILTER (source = 'population'), 0)::DOUBLE AS population,
        trunc(coalesce(sum(amount) FILTER (source = 'births'), 0))::BIGINT AS live_births,
        trunc(coalesce(sum(amount) FILTER (source = 'deaths'), 0))::BIGINT AS deaths
    FROM (SELECT unnest(['unsplit', 'one_run', 'staged', 'corrected', 'deduplicated']) AS build, * FROM grid)
    LEFT JOIN parts USING (build, state, year, sex)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN population > 0 THEN live_births / population * if(build IN ('corrected', 'deduplicated'), 1, 1000) END
        AS births_per_1000,
    CASE WHEN population > 0 THEN deaths / population * if(build IN ('corrected', 'deduplicated'), 1, 1000) END
        AS deaths_per_1000,
    live_births - deaths AS natural_increase
FROM counts
