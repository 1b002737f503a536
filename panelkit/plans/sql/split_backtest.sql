-- uses: figures
WITH by_sex AS (
    SELECT source, state, year,
        (max(amount * 1000000) FILTER (sex = 'Male'))::HUGEINT AS m,
        (max(amount * 1000000) FILTER (sex = 'Female'))::HUGEINT AS f
    FROM figures
    GROUP BY ALL
), trials AS (
    SELECT e.source, year, e.m, e.m + e.f AS total, unnest([true, false]) AS is_by_population,
        unnest([p.m, 105]) AS part, unnest([p.m + p.f, 205]) * 1000000 AS whole
    FROM by_sex e JOIN by_sex p USING (state, year)
    WHERE e.source IN ('births', 'deaths') AND e.m >= 0 AND e.f >= 0 AND p.source = 'population' AND p.m + p.f > 0
), errors AS (
    SELECT *, (total * part % whole + whole) % whole AS above, (total * part - above) // whole AS below,
        abs((below + (2 * above > whole OR 2 * above = whole AND below % 2 <> 0)::INTEGER) * 1000000 - m) AS error
    FROM trials
)
SELECT source, year, count(*) // 2 AS states, sum(total) / 2e6 AS persons,
    sum(error) FILTER (is_by_population) / 1e6 AS misplaced_by_population,
    sum(error) FILTER (NOT is_by_population) / 1e6 AS misplaced_by_ratio
FROM errors
GROUP BY ALL
