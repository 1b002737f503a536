-- uses: grid_sums
SELECT (row_number() OVER (ORDER BY list_order, state, year, sex DESC))::INTEGER AS place, state, year, sex,
    count(*) OVER () AS missing_total
FROM grid_sums
WHERE coalesce(population, 0) = 0
QUALIFY place <= 20
