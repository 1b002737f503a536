-- uses: grand_totals
SELECT state, year,
    count(*) FILTER (source = 'population') AS population_rows,
    count(*) FILTER (source = 'births') AS birth_rows,
    count(*) FILTER (source = 'deaths') AS death_rows,
    population_rows * greatest(birth_rows, 1) * greatest(death_rows, 1) AS merged_rows
FROM grand_totals
WHERE state IS NOT NULL
GROUP BY state, year
HAVING population_rows > 0 AND [population_rows, birth_rows, death_rows] <> [1, 1, 1]
