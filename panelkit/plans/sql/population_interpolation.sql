-- uses: grid, figures
WITH known AS (
    SELECT state, sex, year, amount::DOUBLE AS amount FROM figures WHERE source = 'population' AND amount > 0
)
SELECT g.state, g.year, g.sex,
    CASE WHEN a.year < b.year THEN a.amount + (b.amount - a.amount) * (g.year - a.year) / (b.year - a.year)
        ELSE coalesce(a.amount, b.amount)
    END AS population,
    CASE WHEN a.year = b.year THEN 'observed'
        WHEN a.year < b.year THEN 'interpolated'
        WHEN coalesce(a.year, b.year) IS NOT NULL THEN 'carried'
        ELSE 'none'
    END AS method
FROM grid g
ASOF LEFT JOIN known a ON a.state = g.state AND a.sex = g.sex AND g.year >= a.year
ASOF LEFT JOIN known b ON b.state = g.state AND b.sex = g.sex AND g.year <= b.year
