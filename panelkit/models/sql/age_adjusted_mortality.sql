-- Each of the eight choices of free rates is solved by Cramer's rule; the best without a negative rate is kept.
-- uses: age_structure, headlines
WITH examples AS (
    SELECT state, year, children AS x, working_age AS y, seniors AS z, x + y + z AS population,
        headline::DOUBLE AS deaths
    FROM age_structure JOIN headlines USING (state, year)
    WHERE source = 'deaths' AND headline >= 0 AND sex = 'Both' AND children > 0 AND working_age > 0 AND seniors > 0
), equations AS (
    SELECT free & 1 AS i, (free >> 1) & 1 AS j, free >> 2 AS k,
        if(i = 1, sum(x * x / population), 1) AS xx, i * j * sum(x * y / population) AS xy,
        if(j = 1, sum(y * y / population), 1) AS yy, j * k * sum(y * z / population) AS yz,
        if(k = 1, sum(z * z / population), 1) AS zz, i * k * sum(x * z / population) AS xz,
        i * sum(x * deaths / population) AS xd, j * sum(y * deaths / population) AS yd,
        k * sum(z * deaths / population) AS zd, sum(deaths) / sum(population) AS crude_rate
    FROM examples, range(8) choices(free)
    GROUP BY free
), solutions AS (
    SELECT *, xx * (yy * zz - yz * yz) - xy * (xy * zz - yz * xz) + xz * (xy * yz - yy * xz) AS det,
        (xd * (yy * zz - yz * yz) - xy * (yd * zz - yz * zd) + xz * (yd * yz - yy * zd)) / det AS a,
        (xx * (yd * zz - yz * zd) - xd * (xy * zz - yz * xz) + xz * (xy * zd - yd * xz)) / det AS b,
        (xx * (yy * zd - yd * yz) - xy * (xy * zd - yd * xz) + xd * (xy * yz - yy * xz)) / det AS c
    FROM equations
), best AS (
    FROM solutions
    WHERE det > 1e-12 * xx * yy * zz AND least(a, b, c) >= 0
    ORDER BY a * xd + b * yd + c * zd DESC
    LIMIT 1
)
SELECT state, year, population, deaths, a * x + b * y + c * z AS expected_deaths,
    deaths / nullif(expected_deaths, 0) AS mortality_ratio, mortality_ratio * crude_rate AS adjusted_rate
FROM examples, best
