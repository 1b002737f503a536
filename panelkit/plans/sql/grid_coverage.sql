-- uses: grid, keyed_rows
WITH sums AS (
    SELECT source, state, year, sex, sum(value) AS amount FROM keyed_rows GROUP BY ALL
), statuses AS (
    SELECT g.*,
        CASE WHEN own.sex IS NULL AND total.sex IS NOT NULL THEN 'total_only'
            WHEN own.sex IS NULL THEN 'absent'
            WHEN own.amount IS NULL THEN 'blank'
            WHEN own.amount = 0 THEN 'zero'
            ELSE 'present'
        END AS status
    FROM (SELECT *, unnest(['population', 'births', 'deaths', 'students']) AS source FROM grid) g
    LEFT JOIN sums own
        ON own.source = g.source AND own.state = g.state AND own.year = g.year AND own.sex = g.sex
    LEFT JOIN sums total
        ON total.source = g.source AND total.state = g.state AND total.year = g.year AND total.sex = 'Both'
)
SELECT state, year, sex,
    max(status) FILTER (source = 'population') AS population_status,
    max(status) FILTER (source = 'births') AS births_status,
    max(status) FILTER (source = 'deaths') AS deaths_status,
    max(status) FILTER (source = 'students') AS students_status
FROM statuses
GROUP BY ALL
