-- uses: cell_rows
WITH bands AS (
    SELECT if(low = 85, '85+', low || '-' || (low + 4)) AS age,
        CASE WHEN low < 15 THEN '0-14' WHEN low < 65 THEN '15-64' ELSE '65+' END AS broad,
        count(*) OVER (PARTITION BY broad) AS n_bands
    FROM range(0, 90, 5) ages(low)
), sums AS (
    SELECT state, year, sex, age, sum(value)::DOUBLE AS size
    FROM cell_rows
    WHERE source = 'population' AND sex IN ('Male', 'Female') AND ethnicity = 'overall' AND value >= 0
    GROUP BY ALL
), detailed AS (
    SELECT state, year, sex, broad, age, size, size / sum(size) OVER whole AS share
    FROM sums JOIN bands USING (age)
    WINDOW whole AS (PARTITION BY state, year, sex, broad)
    QUALIFY count(*) OVER whole = n_bands AND sum(size) OVER whole > 0
), pooled AS (
    SELECT sex, age, sum(size) / sum(sum(size)) OVER (PARTITION BY sex, broad) AS share
    FROM detailed
    GROUP BY sex, broad, age
), undivided AS (
    FROM (SELECT state, year, sex, b.age, size, n_bands FROM sums s JOIN bands b ON b.broad = s.age)
    ANTI JOIN detailed USING (state, year, sex, age)
)
SELECT state, year, sex, age, size AS population, 'observed' AS method FROM detailed
UNION ALL
SELECT state, u.year, sex, age, u.size * coalesce(d.share, p.share, 1 / n_bands),
    CASE WHEN d.share IS NOT NULL THEN 'nearest' WHEN p.share IS NOT NULL THEN 'pooled' ELSE 'even' END
FROM undivided u LEFT JOIN detailed d USING (state, sex, age) LEFT JOIN pooled p USING (sex, age)
QUALIFY row_number() OVER (PARTITION BY state, u.year, sex, age ORDER BY abs(d.year - u.year), d.year) = 1
