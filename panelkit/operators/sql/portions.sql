-- Every both-sexes total of births and deaths, split under each build's rule in whole millionths.
-- uses: plain_sums, figures, true_figures
WITH amounts AS (
    SELECT unnest(['plain', 'one_run', 'staged']) AS build, * FROM plain_sums
    UNION ALL SELECT 'figures', * FROM figures
    UNION ALL FROM true_figures
), weights AS (
    SELECT build, state, year,
        CASE WHEN build = 'staged' THEN 0 END AS absent,
        coalesce(max(amount * 1000000) FILTER (sex = 'Male'), absent)::HUGEINT AS m,
        coalesce(max(amount * 1000000) FILTER (sex = 'Female'), absent)::HUGEINT AS f
    FROM amounts
    WHERE source = 'population'
    GROUP BY build, state, year
), males AS (
    SELECT build, source, state, year, amount AS total,
        CASE WHEN m + f > 0 THEN [m, m + f]
            WHEN m + f <= 0 AND build = 'one_run' THEN [5125, 10000]
            ELSE [105, 205]
        END AS fraction,
        NOT coalesce(m + f > 0, false) AS is_fallback,
        (amount * 1000000)::HUGEINT * fraction[1] AS dividend,
        fraction[2] * 1000000 AS divisor,
        (dividend % divisor + divisor) % divisor AS above,
        (dividend - above) // divisor AS below,
        (below + (2 * above > divisor OR 2 * above = divisor AND below % 2 <> 0)::INTEGER)::BIGINT AS male
    FROM amounts LEFT JOIN weights USING (build, state, year)
    WHERE source IN ('births', 'deaths') AND sex = 'Both'
)
SELECT build, source, state, year, 'Male' AS sex, total, male::DECIMAL(38, 6) AS portion, is_fallback FROM males
UNION ALL
SELECT build, source, state, year, 'Female', total,
    CASE WHEN build = 'one_run' THEN trunc(total - male)::DECIMAL(38, 6) ELSE total - male END, is_fallback
FROM males
