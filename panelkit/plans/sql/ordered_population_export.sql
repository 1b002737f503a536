-- uses: grid_sums
SELECT row_number() OVER (ORDER BY list_order, state, year, sex DESC) AS line_no, state, year, sex,
    population::DOUBLE AS population
FROM grid_sums
